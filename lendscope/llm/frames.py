"""Helpers for passing input columns through an operator without name collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.functions.columns import column


def stash_columns(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Rename the columns of ``df`` to internal aliases to avoid name collisions, and add ``working_cols``."""
    stashed_cols = (
        column(name).alias(f"_carried{position}")
        for position, name in enumerate(df.columns)
    )
    return df.select(
        *stashed_cols, *(expr.alias(name) for name, expr in working_cols.items())
    )


def restore_columns(
    df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo ``stash_columns`` and append ``added_cols``, which replace any original columns of the same name."""
    restored_cols = (
        F.col(f"_carried{position}").alias(name)
        for position, name in enumerate(original_df.columns)
        if name.lower() not in added_cols
    )
    return df.select(*restored_cols, *added_cols)
