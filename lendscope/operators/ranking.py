"""Top-N selection and ranking within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.runtime import checkpoint


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based rank in ``place``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    total_of: str | None = None,
) -> DataFrame:
    """Add ``place``, the one-based row number within each group, for groups of any size.

    A window over the group would sort it in a single task. Instead, rows are range-partitioned, numbered within
    each partition, and offset by the group's row count in preceding partitions. If ``total_of`` names a column,
    its group sum is added as ``total``. ``group_cols`` must not contain nulls.
    """
    # Range boundaries are sampled, so checkpoint to give both sides of the join the same partitioning.
    ranged_df = checkpoint(
        df.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    range_keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    agg_exprs = [
        (F.sum(F.count("*")).over(group_window.orderBy("_range")) - F.count("*")).alias(
            "_before"
        )
    ]
    if total_of:
        agg_exprs.append(F.sum(F.sum(total_of)).over(group_window).alias("total"))
    return (
        ranged_df.withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
        )
        .join(ranged_df.groupBy(*range_keys).agg(*agg_exprs), range_keys)
        .withColumn("place", F.col("_before") + F.col("place"))
        .drop("_range", "_before")
    )
