"""Equal-width histograms for any number of series in two passes: one for the ranges and one for the counts."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.quantiles import quantiles
from lendscope.operators.series import Moments, SeriesSet, lookup_by_series
from lendscope.runtime import run_concurrently


class _Axis:
    """Equal-width bins for each series. A constant series gets a range of width 1 centred on its value."""

    def __init__(
        self, ranges: Iterable[tuple[float | None, float | None]], bins: Column
    ):
        padded_ranges = [
            (lo - 0.5, hi + 0.5) if lo is not None and lo == hi else (lo, hi)
            for lo, hi in ranges
        ]
        self._low = lookup_by_series(lo for lo, _ in padded_ranges)
        self._span = lookup_by_series(
            None if lo is None else hi - lo for lo, hi in padded_ranges
        )
        self._bins = bins

    def bin_of(self, value_col: str) -> Column:
        """Return the zero-based bin index of each value. The maximum falls in the last bin."""
        bin_index = F.floor((F.col(value_col) - self._low) * self._bins / self._span)
        return F.least(bin_index, self._bins - 1).cast("int")

    def lower_edge(self, bin_index: Column) -> Column:
        """Return the lower edge of a bin."""
        return self._low + bin_index * self._span / self._bins


def histogram(series: SeriesSet, bins: int | Sequence[int] | None = None) -> DataFrame:
    """Compute a histogram for each non-empty series, including empty bins.

    ``bins`` is the number of bins: one value for all series, one per series, or None to infer it from the data.
    """
    if bins is None:
        moments, quartiles = run_concurrently(
            series.values.sparkSession,
            series.moments,
            lambda: quantiles(series, (0.25, 0.75)),
        )
        bins = [
            automatic_bins(m, q75 - q25) if m.n else None
            for m, (q25, q75) in zip(moments, quartiles)
        ]
    else:
        moments = series.moments()
        requested_bins = [bins] * len(series) if isinstance(bins, int) else bins
        bins = [
            n_bins if m.n else None
            for m, n_bins in zip(moments, requested_bins, strict=True)
        ]

    axis = _Axis(((m.low, m.high) for m in moments), lookup_by_series(bins, "int"))
    binned_df = series.values.select(
        "series", axis.bin_of("value").alias("bin"), F.lit(1).alias("n")
    )
    counts_df = (
        binned_df.unionByName(series.slots(bins, "bin").withColumn("n", F.lit(0)))
        .groupBy("series", "bin")
        .agg(F.sum("n").alias("n"))
    )
    lower = axis.lower_edge(F.col("bin"))
    upper = axis.lower_edge(F.col("bin") + 1)
    return series.labelled(
        counts_df.select(
            "series", "bin", lower.alias("lower_edge"), upper.alias("upper_edge"), "n"
        )
    )


def automatic_bins(moments: Moments, interquartile_range: float) -> int:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts, capping the latter at ``2 * sqrt(n)``."""
    n, span = moments.n, moments.high - moments.low
    if span == 0:
        return 1
    sturges_width = span / (math.log2(n) + 1)
    freedman_diaconis_width = max(
        2 * interquartile_range / n ** (1 / 3), span / (2 * math.sqrt(n))
    )
    return math.ceil(span / min(sturges_width, freedman_diaconis_width))


def grid_histogram(
    df: DataFrame, grids: Mapping[str, tuple[Column, Column]], bins: int
) -> DataFrame:
    """Compute a 2D histogram for each named ``(x, y)`` pair, omitting empty cells and rows with a null coordinate."""
    pairs = (
        F.struct(x.cast("double").alias("x"), y.cast("double").alias("y"))
        for x, y in grids.values()
    )
    points_df = (
        df.select(F.posexplode(F.array(*pairs)).alias("series", "point"))
        .select("series", "point.*")
        .dropna()
    )
    bounds_df = points_df.groupBy("series").agg(
        F.min("x"), F.max("x"), F.min("y"), F.max("y")
    )
    bounds_by_series = {row[0]: row[1:] for row in bounds_df.collect()}
    ranges = [bounds_by_series.get(index, (None,) * 4) for index in range(len(grids))]
    x_axis = _Axis((bounds[:2] for bounds in ranges), F.lit(bins))
    y_axis = _Axis((bounds[2:] for bounds in ranges), F.lit(bins))
    grouped = points_df.groupBy(
        "series", x_axis.bin_of("x").alias("x_bin"), y_axis.bin_of("y").alias("y_bin")
    )
    return grouped.count().select(
        lookup_by_series(grids, "string").alias("grid"),
        "x_bin",
        "y_bin",
        x_axis.lower_edge(F.col("x_bin")).alias("x_lower"),
        y_axis.lower_edge(F.col("y_bin")).alias("y_lower"),
        F.col("count").alias("n"),
    )
