"""Tests for histograms and density curves against their mathematical definitions."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.operators.density import kernel_density
from lendscope.operators.histograms import grid_histogram, histogram
from lendscope.operators.series import SeriesSet
from tests.support import brute_force_density, frame


def test_histogram_edges_constant_and_empty_series(spark):
    df = spark.createDataFrame(
        [(0, 3, None), (5, 3, None), (10, 3, None)], "x long, same long, empty long"
    )
    bins = histogram(SeriesSet.of_columns(df, df.columns), 2)
    assert sorted(map(tuple, bins.collect())) == [
        ("same", 0, 2.5, 3.0, 0),
        ("same", 1, 3.0, 3.5, 3),
        ("x", 0, 0.0, 5.0, 1),
        ("x", 1, 5.0, 10.0, 2),
    ]


def test_automatic_bin_count_depends_on_sample_size_and_spread(spark):
    n = 4096
    pdf = pd.DataFrame(
        {
            "even": np.linspace(0, 1, n),
            "outlier": [*np.linspace(0, 1, n - 1), 1e6],
            "same": 1.0,
        }
    )
    pdf["two_values"] = np.arange(n) % 2 * 13.0
    bins = (
        histogram(SeriesSet.of_columns(frame(spark, pdf), list(pdf)))
        .toPandas()
        .groupby("column_name")
    )
    assert bins.size().to_dict() == {
        "even": pytest.approx(16, abs=1),
        "outlier": 128,
        "same": 1,
        "two_values": 13,
    }
    assert set(bins.n.sum()) == {n}


def test_grid_histogram_excludes_rows_with_null_coordinates(spark):
    df = spark.createDataFrame([(0, 0), (10, 1), (10, 1), (99, None)], "x long, y long")
    grids = {"both": (F.col("x"), F.col("y")), "none": (F.col("x"), F.lit(None))}
    assert sorted(map(tuple, grid_histogram(df, grids, 2).collect())) == [
        ("both", 0, 0, 0.0, 0.0, 1),
        ("both", 1, 1, 5.0, 0.5, 2),
    ]


@pytest.mark.parametrize("margin", [0, 3])
def test_kernel_density_matches_brute_force_including_tails(spark, margin):
    rng, n = np.random.default_rng(3), 3000
    pdf = pd.DataFrame(
        {
            "long_tail": rng.lognormal(10, 2, n),
            "outlier": [*rng.normal(size=n - 1), 1e4],
            "tiny": rng.normal(size=n) * 1e-9,
            "constant": 0.1,
        }
    )
    curves = kernel_density(
        SeriesSet.of_columns(frame(spark, pdf), list(pdf)), margin=margin
    ).toPandas()
    assert curves.groupby("column_name").size().to_dict() == {
        "long_tail": 200,
        "outlier": 200,
        "tiny": 200,
    }
    for name, curve in curves.groupby("column_name"):
        expected = brute_force_density(pdf[name], curve.x)
        np.testing.assert_allclose(
            curve.density, np.where(expected < 1e-30, 0, expected), rtol=1e-9
        )
