"""Tests for jobs on synthetic high-cardinality categorical columns (over 10,000 levels)."""

import numpy as np
import pytest

from lendscope.plans.associations import top_target_correlations
from lendscope.plans.bureau import build_bureau_features
from lendscope.plans.previous_loans import clean_feature_names
from lendscope.plans.reports import application_profile
from lendscope.plans.training_tables import encode_new_applicants
from tests.support import read_pandas, make_table

N_LEVELS = 10_500


@pytest.fixture(scope="module")
def many_dir(tiny_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("many")
    levels = [f"level {i:05d}" for i in range(N_LEVELS)]
    train_pdf = read_pandas(tiny_dir, "application_train").sample(
        N_LEVELS + 500, replace=True, random_state=0
    )
    train_pdf = train_pdf.assign(
        sk_id_curr=range(len(train_pdf)), organization_type=levels + ["risky"] * 500
    )
    train_pdf.assign(
        target=train_pdf.target | (train_pdf.organization_type == "risky").astype(int)
    ).to_parquet(data_dir / "application_train.parquet", index=False)
    test_pdf = (
        train_pdf[:3]
        .drop(columns="target")
        .assign(organization_type=[levels[-1], "unseen", None])
    )
    test_pdf.to_parquet(data_dir / "application_test.parquet", index=False)
    previous_pdf = read_pandas(tiny_dir, "previous_application")[["sk_id_prev"]].sample(
        N_LEVELS, replace=True
    )
    previous_pdf.assign(channel_type=levels).to_parquet(
        data_dir / "previous_application.parquet", index=False
    )
    return str(data_dir)


def test_each_level_has_unique_feature_names(spark, many_dir):
    names = clean_feature_names(spark, many_dir).toPandas()
    assert len(names) == names.unique_name.str.lower().nunique() == 2 * (N_LEVELS + 1)


def test_predictive_level_has_top_target_correlation(spark, many_dir, store):
    train_pdf = read_pandas(many_dir, "application_train")
    (top,) = top_target_correlations(spark, many_dir, count=1).collect()
    assert top.feature == "organization_type_risky"
    assert top.correlation == pytest.approx(
        np.corrcoef(train_pdf.organization_type == "risky", train_pdf.target)[0, 1]
    )
    application_profile(spark, many_dir, store.root)
    assert (
        store.read("target_correlations").where("place = 1").first().feature
        == top.feature
    )


def test_encodes_seen_unseen_and_missing_levels(spark, many_dir):
    seen, unseen, missing = sorted(encode_new_applicants(spark, many_dir).collect())
    assert len(seen.indicators) > N_LEVELS
    assert [(sum(row.indicators), row.n_unseen) for row in (seen, unseen, missing)] == [
        (12, 0),
        (11, 1),
        (12, 0),
    ]


def test_bureau_features_aggregate_high_cardinality_column(spark):
    rows = [
        (credit_id, credit_id % 2, f"level {credit_id}")
        for credit_id in range(N_LEVELS)
    ]
    bureau_df = make_table(
        spark, "bureau", ("sk_id_bureau", "sk_id_curr", "credit_type"), rows
    )
    features_df = build_bureau_features(
        bureau_df, make_table(spark, "bureau_balance", (), [])
    ).packed()
    even, odd = (
        row.level_features for row in features_df.orderBy("sk_id_curr").collect()
    )
    assert (
        even["bureau_credit_type_level 8_mean"],
        odd["bureau_credit_type_level 8_max"],
    ) == (2 / N_LEVELS, 0)
