"""Quantile sketches that approximate a distribution with a bounded number of weighted points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import constant_array

# Per-task sketches are first merged into at most this many groups, so that no single task has to read them all.
MAX_PARTIAL_SKETCHES = 256


def quantile_points(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_points: int
) -> DataFrame:
    """Build up to ``MAX_PARTIAL_SKETCHES`` partial quantile sketches per group in a single pass.

    Each row has the exact ``n``, ``min_value`` and ``max_value`` of one partial sketch, and ``points``: evenly spaced,
    equally weighted quantiles. Their CDF error is at most ``0.75 / n_points``: half the quantile spacing plus the
    sketch's rank error.
    """
    probabilities = constant_array(
        ((i + 0.5) / n_points for i in range(n_points)), "double"
    )
    return df.groupBy(
        *group_cols, (F.spark_partition_id() % MAX_PARTIAL_SKETCHES).alias("part")
    ).agg(
        F.count(value_col).alias("n"),
        F.min(value_col).alias("min_value"),
        F.max(value_col).alias("max_value"),
        F.percentile_approx(value_col, probabilities, 4 * n_points).alias("points"),
    )
