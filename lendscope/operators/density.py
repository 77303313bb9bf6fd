"""Gaussian kernel density estimation (KDE) with constant cost per value.

Evaluating every value's kernel at every grid point would multiply the row count by the grid size.
Following the fast Gauss transform (Greengard and Strain, 1991), values are first aggregated into bins an eighth
of a bandwidth wide. Let ``u`` and ``z`` be the offsets of a value and a grid point from the bin centre, both in
bandwidths. Then

    exp(-(z - u)^2 / 2) = exp(-z^2 / 2) * exp(-u^2 / 2) * sum over k of (z * u)^k / k!

so each bin only needs the sums of ``exp(-u^2 / 2) * u^k``, which Spark partially aggregates before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.series import SeriesSet, lookup_by_series

GRID_POINTS = 200
# Expansion terms needed for floating-point precision, and for an error well under 1% of the peak, respectively.
EXACT_TERMS = 16
APPROX_TERMS = 5

_CELLS_PER_BANDWIDTH = 8
# Densities below this are reported as 0. Kernels more than _REACH bandwidths away contribute far less.
_NEGLIGIBLE_DENSITY = 1e-30
_REACH = 16


def kernel_density(
    series: SeriesSet,
    *,
    points: int = GRID_POINTS,
    margin: float = 0.0,
    terms: int = EXACT_TERMS,
    histogram_bins: Sequence[int] | None = None,
) -> DataFrame:
    """Estimate the density of each series with at least two distinct values, using Scott's rule for the bandwidth.

    Args:
        points: Number of evenly spaced grid points per curve.
        margin: How far to extend the curve beyond the minimum and maximum values, in bandwidths.
        terms: Number of terms in the series expansion; fewer are cheaper but less accurate.
        histogram_bins: Number of bins per series. If given, ``scaled_count`` holds the density in histogram counts.
    """
    moments = series.moments()
    bandwidths = [
        m.std * m.n**-0.2 if m.n and m.low < m.high else None for m in moments
    ]
    n = lookup_by_series((m.n for m in moments), "bigint")
    bandwidth = lookup_by_series(bandwidths)
    min_value = lookup_by_series(m.low for m in moments)
    span = lookup_by_series(m.high for m in moments) - min_value
    step = (span + bandwidth * (2 * margin)) / (points - 1)

    bins_df = (
        series.values.withColumn("position", (F.col("value") - min_value) / bandwidth)
        .withColumn(
            "centre",
            F.rint(F.col("position") * _CELLS_PER_BANDWIDTH) / _CELLS_PER_BANDWIDTH,
        )
        .withColumn("u", F.expr("position - centre"))
        .withColumn("weight", F.expr("exp(-u * u / 2)"))
        .groupBy("series", "centre")
        .agg(
            *(
                F.expr(f"sum(weight{' * u' * k}) / {math.factorial(k)} AS term{k}")
                for k in range(terms)
            )
        )
    )
    polynomial_sql = " + z * (".join(f"term{k}" for k in range(terms)) + ")" * (
        terms - 1
    )
    stride = F.col("stride")
    centre = F.col("centre") + margin
    nearby_points = F.sequence(
        F.greatest(F.floor((centre - _REACH) / stride), F.lit(0)).cast("int"),
        F.least(F.ceil((centre + _REACH) / stride), F.lit(points - 1)).cast("int"),
    )
    kernels_df = (
        bins_df.filter(bandwidth.isNotNull())
        .withColumn("stride", step / bandwidth)
        .withColumn("point_no", F.explode(nearby_points))
        .withColumn("z", F.col("point_no") * stride - centre)
        .selectExpr(
            "series", "point_no", f"exp(-z * z / 2) * ({polynomial_sql}) AS mass"
        )
    )
    grid_df = series.slots(
        (None if h is None else points for h in bandwidths), "point_no"
    )
    density = F.sum("mass") / (n * bandwidth * math.sqrt(2 * math.pi))
    curves_df = (
        kernels_df.unionByName(grid_df.withColumn("mass", F.lit(0.0)))
        .groupBy("series", "point_no")
        .agg(
            n.alias("n"),
            (min_value - bandwidth * margin + F.col("point_no") * step).alias("x"),
            bandwidth.alias("bandwidth"),
            F.when(density < _NEGLIGIBLE_DENSITY, 0.0)
            .otherwise(density)
            .alias("density"),
        )
    )
    if histogram_bins is not None:
        curves_df = curves_df.withColumn(
            "scaled_count",
            F.col("density") * n * span / lookup_by_series(histogram_bins),
        )
    return series.labelled(curves_df)
