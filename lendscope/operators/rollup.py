"""Aggregation of history tables to one row per key.

Every statistic has a fixed-size buffer and is partially aggregated before the shuffle, so a hot key costs no
more than any other. The same rollups work on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import quote

# All statistics except size ignore nulls. An all-null sum is 0, and last is the last non-null value. The mean is
# written as sum / count so that it shares an aggregation buffer with the sum.
_STATISTICS = {
    "min": "min({value})",
    "max": "max({value})",
    "mean": "try_divide(sum(double({value})), count({value}))",
    "std": "stddev_samp({value})",
    "sum": "coalesce(sum({value}), 0)",
    "size": "count(1)",
    "last": "max_by({value}, CASE WHEN {value} IS NOT NULL THEN {order} END)",
}


def rollup(
    df: DataFrame,
    keys: Sequence[str],
    prefix: str,
    statistics: Mapping[str, Sequence[str]],
    order_by: str | None = None,
) -> DataFrame:
    """Aggregate by ``keys`` into ``<prefix>_<column>_<statistic>`` columns, dropping rows with a null key.

    Args:
        statistics: For each column, any of ``min``, ``max``, ``mean``, ``std``, ``sum``, ``size``, ``last``.
        order_by: The ordering column for ``last``. It must not have ties.
    """
    agg_exprs = []
    for name, column_stats in statistics.items():
        for statistic in column_stats:
            if statistic not in _STATISTICS:
                raise ValueError(
                    f"Unknown statistic {statistic!r} for {name}; choose from {', '.join(_STATISTICS)}."
                )
            if statistic == "last" and order_by is None:
                raise ValueError(
                    "The statistic 'last' needs order_by, because rows have no order of their own."
                )
            expression = _STATISTICS[statistic].format(
                value=quote(name), order=quote(order_by or "")
            )
            agg_exprs.append(
                F.expr(f"{expression} AS {quote(f'{prefix}_{name}_{statistic}')}")
            )
    valid_df = df.filter(" AND ".join(f"{quote(key)} IS NOT NULL" for key in keys))
    return valid_df.groupBy(*map(quote, keys)).agg(*agg_exprs)
