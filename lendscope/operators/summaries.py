"""Column profiling: null counts, distinct counts, descriptive statistics and box-plot statistics."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.arithmetic import percent
from lendscope.functions.columns import column, constant_array, quote
from lendscope.operators.frequencies import value_counts
from lendscope.operators.quantiles import QUARTILES, quantiles
from lendscope.operators.series import SeriesSet, lookup_by_series
from lendscope.operators.sketches import MAX_PARTIAL_SKETCHES, quantile_points
from lendscope.operators.unions import union_all
from lendscope.runtime import create_local_df

# A value is an outlier if it lies more than this many interquartile ranges beyond a quartile.
IQR_MULTIPLIER = 1.5
# A column is sparse if its null fraction exceeds this threshold.
NULL_SHARE_THRESHOLD = 0.5


def null_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type and null count, using a single aggregation."""
    counts_sql = ", ".join(f"count({quote(name)})" for name in df.columns)
    totals_df = df.selectExpr("count(1) AS n_rows", f"array({counts_sql}) AS present")
    n_missing = F.col("n_rows") - F.col("n_present")
    return totals_df.select(
        "n_rows", F.posexplode("present").alias("position", "n_present")
    ).select(
        F.get(constant_array(df.columns, "string"), "position").alias("column_name"),
        (F.col("position") + 1).alias("column_no"),
        F.lit(len(df.columns)).alias("n_columns"),
        F.get(
            constant_array((dtype for _, dtype in df.dtypes), "string"), "position"
        ).alias("data_type"),
        "n_rows",
        n_missing.alias("n_missing"),
        percent(n_missing, F.col("n_rows")).alias("missing_percent"),
    )


def high_null_columns(
    df: DataFrame, threshold: float = NULL_SHARE_THRESHOLD
) -> list[str]:
    """Return the names of columns whose null fraction is strictly above ``threshold``."""
    high_null_df = null_counts(df).filter(
        F.try_divide("n_missing", "n_rows") > threshold
    )
    return [row.column_name for row in high_null_df.collect()]


def empty_columns(df: DataFrame) -> list[str]:
    """Return the names of all-null columns."""
    return [
        row.column_name
        for row in null_counts(df).filter("n_missing = n_rows").collect()
    ]


def distinct_counts(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Return the exact number of distinct non-null values in each named column.

    Columns are unpivoted by data type, so that no value is cast and each column is scanned once.
    """
    cols_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        if name in names:
            cols_by_type[dtype].append(name)
    distinct_dfs = [
        value_counts(df, cols).select("column_name", F.lit(1).alias("n"))
        for cols in cols_by_type.values()
    ]
    zeros_df = create_local_df(
        df.sparkSession,
        [(c, 0) for c in df.columns if c in names],
        "column_name string, n int",
    )
    return (
        union_all([*distinct_dfs, zeros_df])
        .groupBy("column_name")
        .agg(F.sum("n").alias("n_distinct"))
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return one row of exact reconciliation totals per column: counts, numeric min/max and string lengths."""

    def build_totals_sql(column_no: int, name: str, dtype: str) -> str:
        col = quote(name)
        min_sql = f"min({col})"
        max_sql = f"max({col})"
        chars_sql = "NULL"
        multiline_sql = "NULL"
        if dtype == "string":
            min_sql, max_sql = "NULL", "NULL"
            chars_sql = f"coalesce(sum(length({col})), 0)"
            multiline_sql = f"count_if(contains({col}, chr(10)))"
        return (
            f"struct({column_no} AS column_no, '{dtype}' AS data_type, count(1) AS n_rows, "
            f"count(1) - count({col}) AS n_missing, double({min_sql}) AS min_value, double({max_sql}) AS max_value, "
            f"bigint({chars_sql}) AS total_chars, bigint({multiline_sql}) AS n_multiline)"
        )

    totals = F.expr(
        f"array({', '.join(build_totals_sql(n, *field) for n, field in enumerate(df.dtypes, start=1))})"
    )
    totals_df = df.agg(
        F.map_from_arrays(constant_array(df.columns, "string"), totals).alias("totals")
    )
    return totals_df.select(F.explode("totals").alias("column_name", "totals")).select(
        "column_name", "totals.*"
    )


def approx_distinct_counts(
    df: DataFrame, names: Sequence[str], log2_sketch_size: int = 14
) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each named column.

    The theta sketch retains the smallest hashes, so the estimate is unaffected by row order or duplicates. It is
    exact up to the sketch size; beyond that, its relative standard error is ``1 / sqrt(sketch size)``.
    """
    sketches = (F.theta_sketch_agg(column(name), log2_sketch_size) for name in names)
    partial_df = df.groupBy(F.spark_partition_id() % MAX_PARTIAL_SKETCHES).agg(
        F.count("*").alias("n_rows"),
        F.array(*(F.count_if(column(name).isNull()) for name in names)).alias("gaps"),
        F.array(*sketches).alias("sketches"),
    )
    merge_exprs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
            F.zeroifnull(F.sum(F.get("gaps", i))).alias("n_missing"),
            F.theta_union_agg(F.get("sketches", i), log2_sketch_size).alias("sketch"),
        )
        for i, name in enumerate(names)
    ]
    merged_df = partial_df.agg(F.array(*merge_exprs).alias("columns")).select(
        F.inline("columns")
    )
    return merged_df.withColumn(
        "approx_distinct", F.theta_sketch_estimate("sketch")
    ).drop("sketch")


def describe(
    series: SeriesSet, probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Return count, mean, sample stddev, min, max and exact quantiles per series, including empty series."""
    quantile_rows = quantiles(series, probabilities.values())
    moments_df = series.values.groupBy("series").agg(
        F.count("*").alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    q_cols = (
        lookup_by_series(row[i] for row in quantile_rows).alias(name)
        for i, name in enumerate(probabilities)
    )
    summary_df = _with_empty_series(series, moments_df)
    return series.labelled(
        summary_df.select(
            "series", "n", "mean", "std", "min_value", *q_cols, "max_value"
        )
    )


def approx_describe(
    series: SeriesSet, probabilities: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Return the exact count, min and max and approximate quantiles per series, in a single pass."""
    n_points = round(1 / rank_error)
    points_df = quantile_points(
        series.values, ["series"], "value", n_points
    ).withColumn("value", F.explode("points"))
    series_window = Window.partitionBy("series")
    cdf = F.sum("n").over(series_window.orderBy("value")) / F.sum("n").over(
        series_window
    )
    summary_df = (
        points_df.withColumn("reached", cdf)
        .groupBy("series")
        .agg(
            F.expr(f"sum(n) DIV {n_points}").alias("n"),
            F.min("min_value").alias("min_value"),
            *(
                F.min(F.when(F.col("reached") >= p, F.col("value"))).alias(name)
                for name, p in probabilities.items()
            ),
            F.max("max_value").alias("max_value"),
        )
    )
    return series.labelled(
        _with_empty_series(series, summary_df).select(*summary_df.columns)
    )


def box_summary(series: SeriesSet) -> DataFrame:
    """Return the quartiles, fences, whiskers and outlier count of each non-empty series."""
    quartile_rows = quantiles(series, QUARTILES.values())
    q25, q50, q75 = (
        lookup_by_series(row[i] for row in quartile_rows) for i in range(len(QUARTILES))
    )
    lower_fence = q25 - (q75 - q25) * IQR_MULTIPLIER
    upper_fence = q75 + (q75 - q25) * IQR_MULTIPLIER
    summary_df = (
        series.values.withColumn(
            "inside",
            F.when(F.col("value").between(lower_fence, upper_fence), F.col("value")),
        )
        .groupBy("series")
        .agg(
            F.count("*").alias("n"),
            F.min("inside").alias("whisker_low"),
            F.max("inside").alias("whisker_high"),
            (F.count("*") - F.count("inside")).alias("n_outliers"),
            F.max("value").alias("max_value"),
        )
    )
    stat_cols = {
        "q25": q25,
        "q50": q50,
        "q75": q75,
        "lower_fence": lower_fence,
        "upper_fence": upper_fence,
    }
    return series.labelled(summary_df.withColumns(stat_cols))


def _with_empty_series(series: SeriesSet, summary_df: DataFrame) -> DataFrame:
    return series.numbers().join(summary_df, "series", "left").fillna({"n": 0})
