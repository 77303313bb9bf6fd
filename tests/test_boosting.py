"""Tests that boosting with feature bundling produces the same trees as MLlib with less computation."""

import gc
import sys

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.models import boosting, boosting_passes, examples, training
from lendscope.models.applicants import Applicants
from lendscope.models.binned import Block
from lendscope.models.boosted_trees import BoostedTrees
from lendscope.models.families import (
    GRADIENT_BOOSTING,
    LEAF_BUDGET_BOOSTING,
    WEIGHTED_BOOSTING,
)
from lendscope.models.risk_model import RiskModel
from lendscope.models.training import TrainingSet
from tests.support import assert_tables_equal, frame, make_synthetic_applicants


@pytest.fixture
def bundled(monkeypatch):
    """Force feature bundling on small tables, with multiple blocks and frequent caching and checkpointing."""
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BUNDLE", 0)
    monkeypatch.setattr(examples, "_LEAST_CELLS_PER_TASK", 4_000)
    monkeypatch.setattr(boosting, "_PASSES_PER_CACHE", 2)
    monkeypatch.setattr(boosting, "_PASSES_PER_CHECKPOINT", 4)


@pytest.fixture
def passes(monkeypatch):
    """Record the number of tasks and models in each training pass."""
    calls, find_splits = [], boosting.find_splits

    def spy_find_splits(rdd, requests, *args):
        calls.append((rdd.getNumPartitions(), len(requests)))
        return find_splits(rdd, requests, *args)

    monkeypatch.setattr(boosting, "find_splits", spy_find_splits)
    return calls


def prepare(spark, applicants: pd.DataFrame, family) -> TrainingSet:
    encoded = Applicants.of(frame(spark, applicants), test_share=0).encode(
        family.encoding
    )
    return TrainingSet.prepare(encoded, family.encoding, F.lit(True))


def test_bundling_one_hot_features_preserves_per_feature_histograms():
    rng = np.random.default_rng(0)
    levels = rng.integers(40, size=500)
    slots = rng.integers(3, size=500)
    values = rng.random(500) + 1j
    binned = np.vstack(
        [levels == np.arange(40)[:, None], rng.integers(30, size=500)]
    ).astype(np.uint8)
    bins_per_feature = np.array([2] * 40 + [32])
    block = Block.pack(0, levels % 2, binned, bins_per_feature, most_codes=64)
    assert block.codes.shape == (2, 500)
    bin_masks = np.vstack(
        [
            bins == np.arange(n_bins)[:, None]
            for bins, n_bins in zip(binned, bins_per_feature)
        ]
    )
    np.testing.assert_allclose(
        block.sums(slots, 3, values),
        [bin_masks @ (values * (slots == i)) for i in range(3)],
    )


@pytest.mark.parametrize(
    "family, settings",
    [
        (GRADIENT_BOOSTING, {"min_samples_split": 60}),
        (WEIGHTED_BOOSTING, {"scale_pos_weight": 2.5}),
    ],
    ids=["filled", "weighted"],
)
def test_bundled_boosting_matches_mllib(spark, bundled, monkeypatch, family, settings):
    applicants = make_synthetic_applicants(2000)
    if family is WEIGHTED_BOOSTING:
        # MLlib uses sample weights to choose bin edges. With few distinct values, only one binning is possible.
        float_cols = applicants.select_dtypes("float").columns
        applicants[float_cols] = (applicants[float_cols].rank(pct=True) * 20).round()
    train_set = prepare(spark, applicants, family)
    settings = {"n_estimators": 4, "max_depth": 3, **settings}
    model = train_set.fit(family, settings)
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BUNDLE", len(applicants) + 1)
    expected = train_set.fit(family, settings)
    assert isinstance(model.classifier, BoostedTrees) and isinstance(
        expected.classifier, family.model_class
    )
    assert_tables_equal(
        model.score_features(train_set.examples.rows),
        expected.score_features(train_set.examples.rows),
    )
    assert model.importances() == pytest.approx(expected.importances(), abs=1e-9)


def test_small_blocks_are_coalesced_to_one_task_per_core(
    spark, bundled, passes, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(examples, "count_tasks", lambda *args: 2 * n_cores)
    train_set = prepare(spark, make_synthetic_applicants(600), GRADIENT_BOOSTING)
    train_set.fit(GRADIENT_BOOSTING, {"n_estimators": 1, "max_depth": 2})
    assert passes == [(n_cores, 1)] * 2


def test_reloaded_bundled_model_scores_unseen_categories(spark, store, bundled):
    model = prepare(spark, make_synthetic_applicants(600), GRADIENT_BOOSTING).fit(
        GRADIENT_BOOSTING, {"n_estimators": 2}
    )
    model.save(store)
    loaded = RiskModel.load(store)
    test_df = frame(spark, make_synthetic_applicants(50).assign(sector="unseen"))
    assert (
        isinstance(loaded.classifier, BoostedTrees)
        and loaded.importances() == model.importances()
    )
    assert_tables_equal(
        loaded.score(test_df), model.score(test_df).where("probability BETWEEN 0 AND 1")
    )


def test_non_root_levels_aggregate_at_most_half_the_rows(spark, bundled, monkeypatch):
    weights, find_splits = [], boosting.find_splits

    def spy_find_splits(rdd, requests, bins_per_feature, *args):
        sums = sum(
            boosting_passes._residual_sums(block, *states[0], requests[0])
            for block, states in rdd.collect()
        )
        weights.append(sums[:, : bins_per_feature[0]].real.sum())
        return find_splits(rdd, requests, bins_per_feature, *args)

    monkeypatch.setattr(boosting, "find_splits", spy_find_splits)
    train_set = prepare(spark, make_synthetic_applicants(600), LEAF_BUDGET_BOOSTING)
    train_set.fit(LEAF_BUDGET_BOOSTING, {"n_estimators": 1, "max_depth": 4})
    assert len(weights) == 4 and weights[0] == 600 and max(weights[1:]) <= 300


@pytest.mark.parametrize(
    "sums_per_reducer, sums_per_pass",
    [(2**20, 2**23), (1, 400)],
    ids=["whole", "in pieces"],
)
def test_deep_tree_leaf_values_equal_weighted_label_means(
    spark, bundled, monkeypatch, sums_per_reducer, sums_per_pass
):
    train_set = prepare(spark, make_synthetic_applicants(2000), LEAF_BUDGET_BOOSTING)
    params = {
        "n_estimators": 1,
        "max_depth": 7,
        "num_leaves": 128,
        "scale_pos_weight": 3.7,
    }
    expected = train_set.fit(LEAF_BUDGET_BOOSTING, params).score_features(
        train_set.examples.rows
    )
    monkeypatch.setattr(boosting_passes, "_SUMS_PER_REDUCER", sums_per_reducer)
    monkeypatch.setattr(boosting, "_SUMS_PER_PASS", sums_per_pass)
    scores = train_set.fit(LEAF_BUDGET_BOOSTING, params).score_features(
        train_set.examples.rows
    )
    assert_tables_equal(scores, expected)
    for probability, leaf in scores.toPandas().groupby("probability"):
        mean = np.average(2 * leaf.target - 1, weights=np.where(leaf.target, 3.7, 1))
        assert probability == pytest.approx(1 / (1 + np.exp(-2 * mean)))


def test_tasks_exclude_imported_modules_from_garbage_collection(spark):
    block = Block.pack(
        0, np.array([0, 1]), np.array([[0, 1]], np.uint8), np.array([2]), most_codes=32
    )
    rdd = boosting_passes.advance(
        spark.sparkContext.parallelize([(block, {})], 1), {0: ()}
    )
    assert rdd.map(
        lambda _: any(obj is sys.modules for obj in gc.get_objects())
    ).collect() == [False]


def test_empty_histogram_bins_are_not_shuffled(spark, bundled, monkeypatch):
    shuffled_sums = []
    add = boosting_passes.HistogramShuffles.add

    def spy_add(shuffles, sums):
        shuffled_sums.append(
            np.concatenate([chunk[-1].ravel() for _, chunk in sums.collect()])
        )
        return add(shuffles, sums)

    monkeypatch.setattr(boosting_passes.HistogramShuffles, "add", spy_add)
    train_set = prepare(spark, make_synthetic_applicants(600), WEIGHTED_BOOSTING)
    train_set.fit(WEIGHTED_BOOSTING, {"n_estimators": 1, "max_depth": 8})
    assert len(shuffled_sums) == 8 and all(
        (sums.real > 0).all() for sums in shuffled_sums
    )


def test_batched_shallow_model_skips_deeper_passes_and_matches_standalone_fit(
    spark, bundled, passes
):
    train_set = prepare(spark, make_synthetic_applicants(600), GRADIENT_BOOSTING)
    candidates = [
        {"n_estimators": 3, "max_depth": 2, "subsample": 0.7},
        {"n_estimators": 2, "max_depth": 3},
    ]
    batched = dict(train_set.fit_binned(GRADIENT_BOOSTING, candidates))[0]
    assert [n_models for _, n_models in passes] == [2, 2, 1, 2, 2, 1, 1, 1]
    standalone = train_set.fit(GRADIENT_BOOSTING, candidates[0])
    assert_tables_equal(
        batched.score_features(train_set.examples.rows),
        standalone.score_features(train_set.examples.rows),
    )
