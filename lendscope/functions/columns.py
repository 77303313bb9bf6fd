"""Helpers for selecting, quoting and normalising columns.

Operators that generate one expression per column of a wide table build them as SQL strings with ``quote``.
Each ``Column`` operation makes several JVM calls, which adds up to seconds of overhead.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as struct field access."""
    return F.col(quote(name))


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal from a single JSON string, which the optimiser constant-folds."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")


def double_array(columns: Iterable[str]) -> Column:
    """Combine the given columns into one ``array<double>``."""
    elements = ", ".join(f"double({quote(name)})" for name in columns)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, StringType) and f.name not in exclude
    ]


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as a value greater than any number."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quote(name)}, NULL) AS {quote(name)}"
                if dtype in ("float", "double")
                else quote(name)
            )
            for name, dtype in df.dtypes
        )
    )


def as_doubles(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Cast the given columns to double, leaving the others unchanged."""
    return df.selectExpr(
        *(
            (
                f"double({quote(name)}) AS {quote(name)}"
                if name in columns
                else quote(name)
            )
            for name in df.columns
        )
    )
