"""Check that sharing computation across model families and tuning trials does not change their results."""

import numpy as np
import pytest

from lendscope.models import boosting, forest_passes, training
from lendscope.models.families import (
    LEAF_BUDGET_BOOSTING,
    RANDOM_FOREST,
    WEIGHTED_BOOSTING,
)
from tests.support import frame, make_synthetic_applicants
from tests.test_boosting import prepare

WEIGHTED_FAMILIES = (WEIGHTED_BOOSTING, LEAF_BUDGET_BOOSTING)


@pytest.fixture(autouse=True)
def binned(monkeypatch):
    """Force all trees to train on binned rows, regardless of table size."""
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BUNDLE", 0)
    monkeypatch.setattr(training, "_LEAST_ROWS_TO_BIN_FORESTS", 0)


@pytest.fixture
def models_per_pass(monkeypatch):
    request_counts = []
    original_find_splits = boosting.find_splits

    def find_splits_spy(rows, requests, *args):
        request_counts.append(len(requests))
        return original_find_splits(rows, requests, *args)

    monkeypatch.setattr(boosting, "find_splits", find_splits_spy)
    return request_counts


def test_shallow_model_fitted_with_deep_model_matches_standalone_fit(spark):
    dataset = prepare(spark, make_synthetic_applicants(3000), WEIGHTED_BOOSTING)
    candidates = [
        {"n_estimators": 1, "max_depth": 7},
        {"n_estimators": 2, "max_depth": 2, "scale_pos_weight": 3.7},
    ]
    batched = dict(dataset.fit_binned(WEIGHTED_FAMILIES, candidates))
    standalone = dataset.fit(LEAF_BUDGET_BOOSTING, candidates[1])
    assert (batched[0].family, batched[1].family) == WEIGHTED_FAMILIES
    np.testing.assert_equal(batched[1].classifier.trees, standalone.classifier.trees)


def test_forests_share_row_counts_while_splits_match(spark, monkeypatch):
    dataset = prepare(spark, make_synthetic_applicants(1000), RANDOM_FOREST)
    candidates = [
        {"n_estimators": 2, "max_depth": 2},
        {"n_estimators": 3, "max_depth": 3},
    ]
    params = {
        "n_estimators": 3,
        "max_depth": 3,
        "min_samples_leaf": 150,
        "balanced": True,
    }
    batched = dict(dataset.fit_binned(RANDOM_FOREST, [*candidates, params]))[2]
    standalone = dataset.fit(RANDOM_FOREST, params)
    np.testing.assert_equal(batched.classifier.trees, standalone.classifier.trees)
    call_count = spark.sparkContext.accumulator(0)
    original_count_rows = forest_passes._count_rows

    def count_rows_spy(*args):
        call_count.add(1)
        return original_count_rows(*args)

    monkeypatch.setattr(forest_passes, "_count_rows", count_rows_spy)
    assert (
        len(dict(dataset.fit_binned(RANDOM_FOREST, candidates))) == 2
        and call_count.value == 3 * 3
    )
