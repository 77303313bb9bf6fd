"""Frequency counts of values and conditions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.arithmetic import percent
from lendscope.functions.columns import column, constant_array
from lendscope.operators.ranking import rank_within


def value_counts(
    df: DataFrame, names: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count non-null values as ``(column_name, value, n)`` rows. The columns must have the same type."""
    long_df = df.select(
        F.posexplode(F.array(*map(column, names))).alias("position", value_col)
    )
    counts_df = (
        long_df.filter(F.col(value_col).isNotNull())
        .groupBy("position", value_col)
        .agg(F.count("*").alias("n"))
    )
    return counts_df.select(
        F.get(constant_array(names, "string"), "position").alias("column_name"),
        value_col,
        "n",
    )


def rank_counts(counts_df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Add each count's ``share`` of its group and its rank (``place``) by descending count, breaking ties by value."""
    ranked_df = rank_within(counts_df, by, [F.desc("n"), value_col], total_of="n")
    return ranked_df.select(
        *by, value_col, "n", (F.col("n") / F.col("total")).alias("share"), "place"
    )


def condition_shares(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return the count and percentage of rows that match each named condition."""
    counts_df = df.agg(
        _counts_by_name(conditions).alias("counts"), F.count("*").alias("n_rows")
    )
    long_df = counts_df.select(
        F.explode("counts").alias("condition_name", "n"), "n_rows"
    )
    return long_df.withColumn("percent_of_rows", percent(F.col("n"), F.col("n_rows")))


def label_shares(
    df: DataFrame, segments: Mapping[str, Column], label: str
) -> DataFrame:
    """Return the class distribution of ``label`` within each named segment. Segments may overlap."""
    counts_df = df.groupBy(label).agg(_counts_by_name(segments).alias("counts"))
    long_df = counts_df.select(label, F.explode("counts").alias("segment", "n")).filter(
        F.col("n") > 0
    )
    segment_percent = percent(
        F.col("n"), F.sum("n").over(Window.partitionBy("segment"))
    )
    return long_df.select(
        "segment", label, "n", segment_percent.alias("percent_of_segment")
    )


def _counts_by_name(conditions: Mapping[str, Column]) -> Column:
    return F.map_from_arrays(
        constant_array(conditions, "string"),
        F.array(*map(F.count_if, conditions.values())),
    )
