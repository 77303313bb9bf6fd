"""Parent-child joins and referential integrity checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.unions import union_all


def without_orphans(child_df: DataFrame, parent_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``child_df`` whose join key exists in ``parent_df``."""
    return child_df.join(parent_df.select(key), key, "left_semi")


def attach(
    parent_df: DataFrame, rollups: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Left-join rollups that have one row per key. Unmatched parent rows get nulls, even in count columns."""
    return reduce(
        lambda acc, rollup_df: acc.join(rollup_df, list(join_keys), "left"),
        rollups,
        parent_df,
    )


def key_presence(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per distinct non-null key, with a boolean per table indicating whether it contains the key.

    Uses a single aggregation instead of joins, so a skewed key is reduced to one row per task before the shuffle.
    """
    tagged_df = union_all(
        [
            df.select(key, F.lit(1 << i).alias("_bit"))
            for i, df in enumerate(tables.values())
        ]
    )
    bitmask_df = (
        tagged_df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.bit_or("_bit").alias("_bits"))
    )
    return bitmask_df.select(
        key,
        *(
            (F.getbit("_bits", F.lit(i)) == 1).alias(name)
            for i, name in enumerate(tables)
        ),
    )


def link_coverage(
    parent_df: DataFrame, children: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Count the distinct matched and unmatched join keys between ``parent_df`` and each child table."""
    in_parent = F.col("_parent")
    coverage_exprs = [
        F.struct(
            F.lit(name).alias("child_table"),
            F.lit(key).alias("key_column"),
            F.count_if(in_parent).alias("n_parent_keys"),
            F.count_if(F.col(name)).alias("n_child_keys"),
            F.count_if(in_parent & F.col(name)).alias("n_shared"),
            F.count_if(in_parent & ~F.col(name)).alias("n_only_parent"),
            F.count_if(~in_parent & F.col(name)).alias("n_only_child"),
        )
        for name in children
    ]
    presence_df = key_presence({"_parent": parent_df, **children}, key)
    return presence_df.agg(F.array(*coverage_exprs).alias("links")).select(
        F.inline("links")
    )
