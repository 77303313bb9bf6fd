"""Tests for rank selection and the summary statistics built on it, using NumPy as a reference."""

import numpy as np
import pandas as pd
import pytest

from lendscope.operators.quantiles import column_quantile, quantiles, select_ranks
from lendscope.operators.series import SeriesSet
from lendscope.operators.summaries import (
    box_summary,
    null_counts,
    describe,
    distinct_counts,
    empty_columns,
    high_null_columns,
)
from tests.support import frame

PROBABILITIES = (0, 0.0001, 0.25, 0.5, 0.75, 0.9999, 1)


def test_quantiles_are_exact_for_pathological_distributions(spark):
    rng, n = np.random.default_rng(1), 30_001
    pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=n),
            "a_third_equal": np.where(rng.random(n) < 1 / 3, 7.0, rng.normal(7, 1, n)),
            "all_magnitudes": rng.choice([-1, 1], n)
            * 10.0 ** rng.uniform(-300, 300, n),
            "neighbouring_doubles": 1 + rng.integers(0, 5000, n) * 2.0**-52,
            "nested_clusters": 1e6 + 10.0 ** rng.uniform(-9, 3, n),
            "signed_zeros": rng.choice([-0.0, 0.0, 5e-324, -5e-324], n),
            "mostly_missing": np.where(
                rng.random(n) < 0.999, np.nan, rng.normal(size=n)
            ),
        }
    )
    actual = quantiles(
        SeriesSet.of_columns(frame(spark, pdf), list(pdf)), PROBABILITIES
    )
    for name, values in zip(pdf, actual):
        np.testing.assert_allclose(
            values, np.nanquantile(pdf[name], PROBABILITIES), rtol=1e-12, atol=1e-323
        )


def test_select_ranks_is_exact_for_64_bit_integers(spark):
    values = np.concatenate(
        [2**62 + np.arange(3000), [-(2**63), 2**63 - 1, 0]]
    ).astype("int64")
    df = frame(spark, pd.DataFrame({"series": np.int32(4), "value": values}))
    ranks = [0, 1, 2, 1500, 1501, 3001, 3002]
    assert select_ranks(df, lambda n: ranks) == {
        4: (3003, dict(zip(ranks, np.sort(values)[ranks].tolist())))
    }


def test_approximate_quantile_is_within_rank_error(spark):
    values = np.sort(np.random.default_rng(2).lognormal(size=50_000))
    estimate = column_quantile(
        frame(spark, pd.DataFrame({"x": values})), "x", 0.9, rank_error=0.002
    )
    assert abs(np.searchsorted(values, estimate) / len(values) - 0.9) <= 0.0021


def test_describe_interpolates_and_keeps_empty_series(spark):
    rows = [
        (1.0, None, 4.0),
        (2.0, None, None),
        (3.0, None, None),
        (10.0, None, None),
        (float("nan"), None, None),
    ]
    df = spark.createDataFrame(rows, "x double, empty double, single double")
    summary = {
        row.column_name: tuple(row)[1:]
        for row in describe(SeriesSet.of_columns(df, df.columns)).collect()
    }
    assert summary["x"] == pytest.approx(
        (4, 4.0, 4.0824829, 1.0, 1.75, 2.5, 4.75, 10.0)
    )
    assert summary["empty"] == (0, *[None] * 7)
    assert summary["single"] == (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)


def test_value_equal_to_iqr_fence_is_not_outlier(spark):
    df = spark.createDataFrame(
        [(1, 1), (2, 2), (3, 3), (4, 4), (100, 7), (None, None)], "far long, edge long"
    )
    box_stats = {
        row.column_name: row
        for row in box_summary(SeriesSet.of_columns(df, df.columns)).collect()
    }
    assert (box_stats["far"].lower_fence, box_stats["far"].upper_fence) == (-1, 7)
    assert (box_stats["far"].n_outliers, box_stats["far"].whisker_high) == (1, 4)
    assert (box_stats["edge"].n_outliers, box_stats["edge"].whisker_high) == (0, 7)


def test_high_null_columns_excludes_exactly_half_null_column(spark):
    rows = [(1, "a", None), (1, None, None), (None, None, None), (None, None, None)]
    df = spark.createDataFrame(rows, "half long, most string, `all.` double")
    assert high_null_columns(df) == ["most", "all."]
    assert empty_columns(df) == ["all."]


def test_missing_percent_is_null_for_empty_table(spark):
    (null_stats,) = null_counts(spark.range(0)).collect()
    assert (null_stats.n_rows, null_stats.n_missing, null_stats.missing_percent) == (
        0,
        0,
        None,
    )


def test_distinct_counts_do_not_round_large_ids(spark):
    rows = [(2**62, "a", None), (2**62 + 1, "A", None), (2**62, None, None)]
    df = spark.createDataFrame(rows, "i long, s string, d double")
    assert dict(distinct_counts(df, df.columns).collect()) == {"i": 2, "s": 2, "d": 0}
