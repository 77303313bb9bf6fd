"""Helpers for unioning multiple DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_tagged(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union all DataFrames, prepending a ``tag_col`` column with the name of each row's source."""
    return union_all(
        [df.select(F.lit(name).alias(tag_col), "*") for name, df in dfs.items()]
    )
