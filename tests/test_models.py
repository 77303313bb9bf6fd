"""Tests for classifiers: holdout performance on synthetic data, reproducibility and save/load round trips."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.models.applicants import Applicants
from lendscope.models.families import (
    FAMILIES,
    LEAF_BUDGET_BOOSTING,
    LOGISTIC,
    RANDOM_FOREST,
    WEIGHTED_BOOSTING,
)
from lendscope.models.risk_model import RiskModel
from lendscope.models.training import HoldoutResult, fit_model
from lendscope.sources.tables import read_table
from tests.support import assert_tables_equal, frame, make_synthetic_applicants

SMALL_ENSEMBLE_PARAMS = {"n_estimators": 8, "max_depth": 3}


@pytest.fixture(scope="module")
def planted(spark):
    return frame(spark, make_synthetic_applicants(3000))


def fit(applications_df, family, params=None):
    examples = Applicants.of(applications_df).encode(family.encoding)
    model = fit_model(examples, family, params)
    return model, model.score_features(examples.rows)


@pytest.mark.parametrize("family", FAMILIES.values(), ids=FAMILIES)
def test_each_family_learns_signal_and_scores_match_after_reload(
    planted, store, family
):
    model, scores_df = fit(
        planted, family, None if family is LOGISTIC else SMALL_ENSEMBLE_PARAMS
    )
    result = HoldoutResult.measure(scores_df)
    assert (result.n_train, result.n_test) == (2400, 600)
    assert result.test_auc > 0.75
    model.save(store)
    assert_tables_equal(
        RiskModel.load(store).score(planted),
        scores_df.select("sk_id_curr", "probability"),
    )


def test_shuffled_labels_give_chance_level_auc(spark):
    applicants = make_synthetic_applicants(6000)
    applicants["target"] = np.random.default_rng(0).permutation(applicants.target)
    assert HoldoutResult.measure(
        fit(frame(spark, applicants), LOGISTIC)[1]
    ).test_auc == pytest.approx(0.5, abs=0.06)


def test_holdout_rows_do_not_leak_into_training(planted):
    is_test = Applicants.of(planted).split.columns["is_test"]
    perturbed_df = planted.withColumn(
        "score", F.when(is_test, 1e6).otherwise(F.col("score"))
    )
    (model, _), (perturbed_model, _) = fit(planted, LOGISTIC), fit(
        perturbed_df, LOGISTIC
    )
    assert model.preparation == perturbed_model.preparation
    assert model.classifier.coefficients == perturbed_model.classifier.coefficients


@pytest.mark.parametrize(
    "family", [WEIGHTED_BOOSTING, LEAF_BUDGET_BOOSTING], ids=lambda family: family.name
)
def test_boosting_splits_on_rare_missing_values_and_unordered_categories(spark, family):
    ids = np.arange(2000)
    numeric_values = np.where(ids % 101 == 0, np.nan, ids)
    categories = (ids % 10).astype(str)
    applicants = pd.DataFrame({"sk_id_curr": ids, "x": numeric_values, "k": categories})
    applicants["target"] = (
        applicants.x.isna() | applicants.k.isin(["1", "4", "6", "9"])
    ).astype("int64")
    _, scores_df = fit(
        frame(spark, applicants), family, {"n_estimators": 1, "max_depth": 2}
    )
    assert HoldoutResult.measure(scores_df)[2:] == (1, 1)


@pytest.mark.parametrize("subsample", [1.0, 0.6])
def test_deep_trees_respect_num_leaves_regardless_of_subsample(planted, subsample):
    params = {
        "n_estimators": 3,
        "max_depth": 15,
        "num_leaves": 20,
        "scale_pos_weight": 9.0,
        "subsample": subsample,
    }
    model, _ = fit(planted, LEAF_BUDGET_BOOSTING, params)
    assert all(10 < (tree.numNodes + 1) // 2 <= 20 for tree in model.classifier.trees)


def forest_scores(spark) -> list[float]:
    _, scores_df = fit(
        frame(spark, make_synthetic_applicants(3000)),
        RANDOM_FOREST,
        SMALL_ENSEMBLE_PARAMS,
    )
    return [row.probability for row in sorted(scores_df.collect())]


def test_seeded_forest_is_reproducible_across_core_counts(spark, monkeypatch):
    monkeypatch.setattr("lendscope.models.examples._LEAST_CELLS_PER_TASK", 10_000)
    script = """if True:
        from pyspark.sql import SparkSession
        from lendscope.models import examples
        from tests.test_models import forest_scores
        examples._LEAST_CELLS_PER_TASK = 10_000
        options = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "3"}
        print(*forest_scores(SparkSession.builder.master("local[1]").config(map=options).getOrCreate()))"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], text=True
    )
    assert list(map(float, stdout.splitlines()[-1].split())) == pytest.approx(
        forest_scores(spark), abs=1e-12
    )
