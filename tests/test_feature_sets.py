"""Tests for jobs with a configurable feature set: training tables, tuning, and scoring with the saved model."""

import shutil

import numpy as np
import pandas as pd
import pytest

from lendscope.models.training import TrainingSet
from lendscope.plans.associations import derived_measure_correlations
from lendscope.plans.features import build_feature_table
from lendscope.plans.training_tables import pruned_training_table
from tests.support import read_pandas


@pytest.fixture(scope="module")
def all_features(spark, small_dir):
    pdf = (
        build_feature_table(spark, small_dir)
        .packed()
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    level_features = pd.DataFrame(
        [dict(entries) for entries in pdf.pop("level_features")], pdf.index, dtype=float
    )
    return pdf.drop(columns="target").join(level_features)


def test_pruned_table_drops_sparse_features_and_label_encodes_strings(
    spark, small_dir, store, all_features
):
    selected = all_features.loc[:, all_features.isna().mean() <= 0.5].sort_index(axis=1)
    numeric = selected.select_dtypes("number")
    categorical = selected.select_dtypes(object)
    codes = categorical.apply(
        lambda col: col.map(
            {value: i for i, value in enumerate(sorted(set(col.dropna())))}
        )
    )
    rows = sorted(pruned_training_table(spark, small_dir, store.root).collect())
    np.testing.assert_allclose(
        np.array([row.features for row in rows], float), numeric, rtol=1e-9, atol=1e-9
    )
    np.testing.assert_array_equal(
        np.array([row.categories for row in rows], float), codes
    )
    assert {row.n_dropped for row in rows} == {
        all_features.shape[1] - selected.shape[1]
    }
    assert [
        row.feature for row in sorted(store.read("feature_names").collect())
    ] == list(numeric)
    assert {row.feature for row in store.read("dropped").collect()} == set(
        all_features
    ) - set(selected)


def test_pruned_table_options_are_independent(spark, tiny_dir):
    raw = read_pandas(tiny_dir, "application_train").iloc[:, 2:]
    row = pruned_training_table(
        spark, tiny_dir, features="raw", drop_sparse=False, one_hot=True
    ).first()
    assert (len(row.features), row.categories, row.n_dropped) == (
        pd.get_dummies(raw, dummy_na=True).shape[1],
        [],
        0,
    )


def test_correlates_custom_measure_with_selected_columns(spark, tiny_dir):
    bureau = read_pandas(tiny_dir, "bureau")
    measures = {"age": "-days_credit"}
    (row,) = derived_measure_correlations(
        spark, tiny_dir, "bureau", ["amt_credit_sum"], measures
    ).collect()
    assert row[:3] == ("bureau", "age", "amt_credit_sum")
    assert row.correlation == pytest.approx(
        -bureau.days_credit.corr(bureau.amt_credit_sum)
    )
