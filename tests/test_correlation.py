"""Tests for pairwise correlations, using pandas as the reference."""

import numpy as np
import pandas as pd
import pytest

from lendscope.operators.correlation import pairwise_correlations, top_correlations
from tests.support import frame, settings


def matrix(df):
    rows = pairwise_correlations(df, df.columns).collect()
    return {
        (row.feature_1, row.feature_2): (row.n_pairs, row.correlation) for row in rows
    }


def test_nulls_are_excluded_pairwise(spark):
    rows = [(1, 1, None), (2, 3, None), (4, 4, None), (None, 9, None), (7, None, None)]
    df = spark.createDataFrame(rows, "x long, y long, z long")
    assert matrix(df) == {
        ("x", "x"): pytest.approx((4, 1)),
        ("x", "y"): pytest.approx((3, 13 / 14)),
        ("y", "y"): pytest.approx((4, 1)),
    }


def test_matches_pandas_across_batches_and_partitions(spark):
    rng, n = np.random.default_rng(4), 5000
    base = rng.normal(size=n)
    far_from_zero = 1e9 + base + rng.normal(size=n)
    pdf = pd.DataFrame(
        {"base": base, "far_from_zero": far_from_zero, "skewed": np.exp(3 * base)}
    )
    pdf = pdf.mask(rng.random(pdf.shape) < [0.1, 0.5, 0.98])
    pdf["placeholder"] = np.where(pdf.base.isna(), 1e12, base + rng.normal(size=n))
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}):
        actual = matrix(frame(spark, pdf))
    assert len(actual) == 10
    for (x, y), (n_pairs, correlation) in actual.items():
        both_non_null = pdf[x].notna() & pdf[y].notna()
        assert n_pairs == both_non_null.sum()
        assert correlation == pytest.approx(pdf[x].corr(pdf[y]), rel=1e-6)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    rng, n = np.random.default_rng(5), 999
    other = np.where(rng.random(n) < 0.5, np.nan, rng.normal(size=n))
    pdf = pd.DataFrame(
        {
            "other": other,
            "constant_there": np.where(np.isnan(other), rng.normal(size=n), 0.1),
            "constant": 0.7,
            "rounded_means": [sum([0.7] * k) / k for k in rng.integers(1, 20, n)],
            "disjoint": np.where(np.isnan(other), rng.normal(size=n), np.nan),
        }
    )
    actual = matrix(frame(spark, pdf))
    assert [actual["other", name][1] for name in pdf.columns[1:]] == [None] * 4
    assert actual["other", "disjoint"][0] == 0


def test_top_correlations_are_ranked_by_absolute_value_then_name(spark):
    rows = [("b", 0.5 + 1e-12), ("a", -0.5), ("c", -0.9), ("d", None), ("e", 0.1)]
    ranked = top_correlations(
        spark.createDataFrame(rows, "feature string, correlation double"),
        3,
        ["feature"],
    )
    assert [(row.place, row.feature) for row in ranked.collect()] == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]
