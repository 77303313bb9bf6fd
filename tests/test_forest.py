"""Tests for random forests on binned data, which match MLlib's trees and train all trees in one pass per level."""

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor

from lendscope.models import examples, families, forest, forest_passes, training
from lendscope.models.boosted_trees import BaggedTrees
from lendscope.models.families import RANDOM_FOREST
from lendscope.models.risk_model import RiskModel
from tests.support import (
    assert_tables_equal,
    frame,
    pairwise_auc,
    make_synthetic_applicants,
)
from tests.test_boosting import prepare


@pytest.fixture(autouse=True)
def binned(monkeypatch):
    """Force binned training on small tables, with multiple blocks and reducers."""
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BIN_FORESTS", 0)
    monkeypatch.setattr(examples, "_LEAST_CELLS_PER_TASK", 2_000)
    monkeypatch.setattr(forest_passes, "_COUNTS_PER_REDUCER", 5_000)


@pytest.mark.parametrize("balanced", [False, True])
def test_tree_matches_mllib_on_same_bootstrap_sample(spark, monkeypatch, balanced):
    # With two features every node samples both, and with few distinct values only one binning is possible.
    applicants = make_synthetic_applicants(3000)[
        ["sk_id_curr", "target", "score"]
    ].dropna(ignore_index=True)
    applicants["score"] = (applicants.score.rank(pct=True) * 9).round()
    applicants["noise"] = (
        np.random.default_rng(0).integers(4, size=len(applicants)).astype(float)
    )
    train_set = prepare(spark, applicants, RANDOM_FOREST)
    params = {
        "n_estimators": 1,
        "max_depth": 4,
        "min_samples_leaf": 70,
        "balanced": balanced,
    }
    model = train_set.fit(RANDOM_FOREST, params)
    sample = []
    partial_tree = forest._TreeState(
        families.forest_settings(model.settings, 1.0), 0
    ).sapling
    for partition_id, partition in enumerate(
        train_set.examples.rows.rdd.glom().collect()
    ):
        sample_counts = forest_passes._sample_rows(
            partial_tree, forest_passes.BinnedRows(partition_id, partition, None)
        )
        sample += [
            row for row, count in zip(partition, sample_counts) for _ in range(count)
        ]

    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BIN_FORESTS", len(applicants) + 1)
    monkeypatch.setattr(
        families,
        "RandomForestRegressor",
        lambda **kwargs: RandomForestRegressor(bootstrap=False, **kwargs),
    )
    sampled = examples.Examples(
        spark.createDataFrame(sample, train_set.examples.rows.schema),
        train_set.examples.design,
    )
    mllib_model = training.TrainingSet(
        sampled, train_set.preparation, train_set.class_sizes
    ).fit(RANDOM_FOREST, params)
    assert (
        isinstance(model.classifier, BaggedTrees)
        and mllib_model.classifier.totalNumNodes > 15
    )
    actual, expected = (
        sorted(m.score(frame(spark, applicants)).collect())
        for m in (model, mllib_model)
    )
    np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-7)
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=1e-6)


def test_nodes_sample_features_uniformly_without_replacement():
    partial_tree = forest._TreeState(
        forest_passes.ForestConfig(1, 1, 1, 1.0, 0), 0
    ).sapling
    sampled_features = forest_passes._sample_columns(
        partial_tree._replace(open_nodes=np.arange(20_000)), 20
    )
    assert (
        sampled_features.shape == (20_000, 5)
        and np.diff(np.sort(sampled_features)).all()
    )
    np.testing.assert_allclose(
        np.bincount(sampled_features.ravel()), [5_000] * 20, rtol=0.05
    )


def test_bootstrap_counts_are_poisson_and_uncorrelated_across_trees_and_blocks():
    partial_tree = forest._TreeState(
        forest_passes.ForestConfig(2, 1, 1, 1.0, 0), 0
    ).sapling
    draws = [
        forest_passes._sample_rows(
            partial_tree._replace(number=tree_id),
            forest_passes.BinnedRows(block_id, np.zeros(200_000), None),
        )
        for tree_id, block_id in [(0, 0), (0, 1), (1, 0)]
    ]
    np.testing.assert_allclose(
        np.bincount(draws[0])[:4] / 200_000, np.exp(-1) / [1, 1, 2, 6], atol=0.004
    )
    np.testing.assert_allclose(np.cov(draws), np.eye(3), atol=0.02)


def test_deep_forest_meets_holdout_auc_after_save_and_load(spark, store):
    applicants = make_synthetic_applicants(1500)
    params = {"n_estimators": 30, "max_depth": 20, "min_samples_leaf": 10}
    model = prepare(spark, applicants[:1000], RANDOM_FOREST).fit(RANDOM_FOREST, params)
    model.save(store)
    loaded = RiskModel.load(store)
    test_df = frame(spark, applicants[1000:].reset_index(drop=True))
    assert (
        isinstance(loaded.classifier, BaggedTrees)
        and len(loaded.classifier.trees) == 30
    )
    assert_tables_equal(
        loaded.score(test_df), model.score(test_df).where("probability BETWEEN 0 AND 1")
    )
    scores = loaded.score(test_df, "target").toPandas()
    assert pairwise_auc(scores.target, scores.probability) > 0.75
