"""Exact quantiles without a global sort, and without collecting a column in one task as ``percentile`` does.

Each pass builds a histogram to locate the bucket containing each target rank; the next pass subdivides only
those buckets. Tasks pre-aggregate bucket counts before the shuffle, so duplicate values add no cost and the
output of a pass is bounded by the number of buckets. Two passes are typical; large high-cardinality tables
need one or two more.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.series import SeriesSet
from lendscope.runtime import create_local_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# First-pass buckets (cells) are log-scaled, each about 1.6% wide, so the value range need not be known up front.
_CELLS_PER_LOG_UNIT = 64
_BELOW_ANY_LOG = -750
# Dropping this many low-order bits from a double gives buckets of about the same width.
_BITS_WITHIN_CELL = 46
# Bucket budget for each later pass, divided among the unresolved ranges.
_CELLS_PER_PASS = 2**18
_LEAST_CELLS_PER_RANGE = 256


class OrderStatistics(NamedTuple):
    """The size of a series and its values at selected zero-based ranks."""

    n: int
    values: dict[int, float]


class _Range(NamedTuple):
    """An inclusive value range ``[low, high]`` of a series, where ``first`` is the rank of its minimum."""

    series: int
    first: int = 0
    low: float | None = None
    high: float | None = None


def select_ranks(
    values: DataFrame,
    ranks_fn: Callable[[int], Iterable[int]],
    rank_error: float = 0.0,
    arrays: DataFrame | None = None,
) -> dict[int, OrderStatistics]:
    """Find the values at the given ranks in every series of ``values``.

    Args:
        values: Rows with an integer ``series`` and a non-null double or bigint ``value``. Scanned once per
            pass, so it must be deterministic.
        ranks_fn: Returns the zero-based target ranks for a series of a given size.
        rank_error: Allowed rank error as a fraction of the series size. A higher tolerance saves passes.
        arrays: The same values as an ``array<double>`` with one element per series. Speeds up the first pass.
    """
    if arrays is None:
        shifted_log = F.log(F.abs(F.col("value").cast("double"))) - _BELOW_ANY_LOG
        bucket = F.zeroifnull(
            F.signum("value") * F.rint(shifted_log * _CELLS_PER_LOG_UNIT)
        )
        histograms = _count_cells(values.withColumnRenamed("series", "parent"), bucket)
    else:
        partial_df = arrays.mapInArrow(
            _batch_cells,
            "parent bigint, cell bigint, n bigint, low double, high double",
        )
        merge_exprs = (
            F.sum("n").alias("n"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        histograms = _group_by_parent(
            partial_df.groupBy("parent", "cell").agg(*merge_exprs)
        )
    results = {
        series_id: OrderStatistics(int(pdf["n"].sum()), {})
        for series_id, pdf in histograms.items()
    }
    searches = {
        series_id: (_Range(series_id), set(ranks_fn(results[series_id].n)))
        for series_id in results
    }

    while True:
        unresolved = defaultdict(list)
        for parent, (search_range, ranks) in searches.items():
            stats = results[search_range.series]
            tolerance = rank_error * stats.n
            for rank, bucket_range, last_rank in _locate_ranks(
                ranks, search_range, histograms[parent]
            ):
                if (
                    bucket_range.low == bucket_range.high
                    or rank - bucket_range.first <= tolerance
                ):
                    stats.values[rank] = bucket_range.low
                elif last_rank - rank <= tolerance:
                    stats.values[rank] = bucket_range.high
                else:
                    unresolved[bucket_range].append(rank)
        if not unresolved:
            return results
        searches = dict(enumerate(unresolved.items()))
        histograms = _split_ranges(values, list(unresolved))


def quantiles(
    series: SeriesSet, probabilities: Iterable[float], rank_error: float = 0.0
) -> list[list[float | None]]:
    """Return the quantiles of each series, linearly interpolated at ``p * (n - 1)``; all None if it is empty."""
    probabilities = list(probabilities)

    def get_adjacent_ranks(n: int) -> list[int]:
        return [
            round_fn(p * (n - 1))
            for p in probabilities
            for round_fn in (math.floor, math.ceil)
        ]

    def interpolate(stats: OrderStatistics | None, probability: float) -> float | None:
        if stats is None:
            return None
        position = probability * (stats.n - 1)
        lower = stats.values[math.floor(position)]
        upper = stats.values[math.ceil(position)]
        return lower if lower == upper else lower + (upper - lower) * (position % 1)

    order_stats = select_ranks(
        series.values, get_adjacent_ranks, rank_error, series.arrays
    )
    return [
        [interpolate(order_stats.get(series_id), p) for p in probabilities]
        for series_id in range(len(series))
    ]


def column_quantile(
    df: DataFrame, name: str, probability: float, rank_error: float = 0.0
) -> float | None:
    """Compute a single quantile of a column."""
    return quantiles(SeriesSet.of_columns(df, [name]), [probability], rank_error)[0][0]


def _locate_ranks(
    ranks: Iterable[int], bounds: _Range, histogram: pd.DataFrame
) -> Iterable[tuple[int, _Range, int]]:
    """Yield each rank with the range of the bucket containing it and that bucket's last rank."""
    counts, lows, highs = (histogram[name].to_numpy() for name in ("n", "low", "high"))
    end_ranks = bounds.first + np.cumsum(counts)
    for rank in ranks:
        idx = np.searchsorted(end_ranks, rank, side="right")
        bucket_range = _Range(
            bounds.series,
            int(end_ranks[idx] - counts[idx]),
            lows[idx].item(),
            highs[idx].item(),
        )
        yield rank, bucket_range, int(end_ranks[idx]) - 1


def _split_ranges(
    values: DataFrame, ranges: Sequence[_Range]
) -> dict[int, pd.DataFrame]:
    """Build an equal-width histogram for each range. There is at most one range per target rank."""
    dtype = dict(values.dtypes)["value"]
    bounds_df = create_local_df(
        values.sparkSession,
        [
            (parent, bounds.series, bounds.low, bounds.high)
            for parent, bounds in enumerate(ranges)
        ],
        f"parent int, series int, low {dtype}, high {dtype}",
    )
    in_range_df = values.join(F.broadcast(bounds_df), "series").where(
        "value BETWEEN low AND high"
    )
    n_buckets = max(_CELLS_PER_PASS // len(ranges), _LEAST_CELLS_PER_RANGE)
    return _count_cells(
        in_range_df, F.floor(F.expr("(value - low) / (high - low)") * n_buckets)
    )


def _count_cells(values: DataFrame, cell: Column) -> dict[int, pd.DataFrame]:
    """Return the count, min and max of each non-empty bucket per ``parent``, in ascending order."""
    counts_df = values.groupBy("parent", cell.alias("cell")).agg(
        F.count("*").alias("n"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return _group_by_parent(counts_df)


def _batch_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate first-pass buckets per Arrow batch, so Spark need not group one row per array element."""
    for batch in filter(len, batches):
        matrix = (
            batch.column(0)
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        # Adding 0.0 normalises -0.0 to 0.0; the two have different bit patterns.
        series = np.add(matrix.T, 0.0, order="C")
        series.sort(axis=1)
        buckets = series.view(np.int64) >> _BITS_WITHIN_CELL
        is_bucket_start = np.ones(series.shape, bool)
        np.not_equal(buckets[:, 1:], buckets[:, :-1], out=is_bucket_start[:, 1:])
        starts = np.flatnonzero(is_bucket_start)
        counts = np.diff(starts, append=series.size)
        lows = series.take(starts)
        highs = series.take(starts + counts - 1)
        data = {
            "parent": starts // len(batch),
            "cell": buckets.take(starts),
            "n": counts,
            "low": lows,
            "high": highs,
        }
        yield pa.record_batch(data).filter(~np.isnan(lows))


def _group_by_parent(counts_df: DataFrame) -> dict[int, pd.DataFrame]:
    counts_pdf = counts_df.drop("cell").toArrow().to_pandas().sort_values("low")
    return {
        int(parent): histogram for parent, histogram in counts_pdf.groupby("parent")
    }
