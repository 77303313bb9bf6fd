"""Exploratory profiling: row previews, null counts, category frequencies, segments and key coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions import credit
from lendscope.functions.columns import column, nan_to_null, string_columns
from lendscope.operators.frequencies import (
    condition_shares,
    label_shares,
    rank_counts,
    value_counts,
)
from lendscope.operators.keys import key_presence, link_coverage
from lendscope.operators.ranking import rank_within, top_rows
from lendscope.operators.summaries import approx_distinct_counts, null_counts
from lendscope.operators.unions import union_tagged
from lendscope.runtime import concurrent_map
from lendscope.sources.schemas import (
    BUREAU_TABLES,
    CLIENT_ID,
    CREDIT_ID,
    HISTORY_TABLES,
    LABEL,
    FOREIGN_KEYS,
    LOAN_ID,
    ROW_ORDER,
    SOURCE_TABLES,
    ForeignKey,
)
from lendscope.sources.tables import (
    ROW_NO,
    read_first_rows,
    read_raw_table,
    read_table,
    read_tables,
)


def head_rows(
    spark: SparkSession,
    data_dir: str,
    table: str = "pos_cash_balance",
    order_by: str = ROW_ORDER,
    count: int = 5,
) -> DataFrame:
    """Preview the first raw rows of a table, sorted by ``order_by`` or, by default, in stored order."""
    df = read_raw_table(spark, data_dir, table)
    if order_by == ROW_ORDER and ROW_ORDER not in df.columns:
        return (
            read_first_rows(spark, data_dir, table, count).orderBy(ROW_NO).drop(ROW_NO)
        )
    return df.orderBy(order_by).limit(count)


def table_previews(
    spark: SparkSession,
    data_dir: str,
    tables: Sequence[str] = SOURCE_TABLES,
    count: int = 5,
) -> DataFrame:
    """Preview the first rows of several tables in stored order, unpivoted to one row per cell.

    Each value goes in ``long_value``, ``double_value`` or ``text_value``, depending on its data type. All three
    are null for a missing value.
    """
    value_types = {
        "long_value": "bigint",
        "double_value": "double",
        "text_value": "string",
    }

    def build_cell_struct(column_no: int, name: str, dtype: str) -> Column:
        cast_type = dtype if dtype in value_types.values() else "string"
        values = (
            (column(name) if cast_type == t else F.lit(None)).cast(t).alias(c)
            for c, t in value_types.items()
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.lit(column_no).alias("column_no"),
            *values,
        )

    def preview_table(table: str) -> DataFrame:
        df = nan_to_null(read_first_rows(spark, data_dir, table, count))
        cells = (
            build_cell_struct(i, *field)
            for i, field in enumerate(df.drop(ROW_NO).dtypes, start=1)
        )
        return df.select(
            F.col(ROW_NO).cast("int").alias("row_no"), F.inline(F.array(*cells))
        )

    return union_tagged(
        dict(zip(tables, concurrent_map(spark, preview_table, tables))), "table_name"
    )


def top_missing_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "previous_application",
    count: int = 10,
) -> DataFrame:
    """Return the columns with the most missing values in a table (previous applications by default)."""
    missing_df = null_counts(read_table(spark, data_dir, table)).select(
        "column_name", "n_missing", "missing_percent"
    )
    return top_rows(
        missing_df.filter(F.col("n_missing") > 0),
        [F.desc("n_missing"), "column_name"],
        count,
    )


def category_frequencies(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = SOURCE_TABLES
) -> DataFrame:
    """Compute the count, share and rank of each category within every string column."""
    counts = {
        table: value_counts(df, string_columns(df), "category")
        for table, df in read_tables(spark, data_dir, tables).items()
        if string_columns(df)
    }
    return rank_counts(
        union_tagged(counts, "table_name"), ["table_name", "column_name"], "category"
    )


def applicant_value_counts(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = (LABEL, "days_employed"),
) -> DataFrame:
    """Count the values of numeric application columns; the defaults show class balance and the sentinel value."""
    counts = value_counts(
        read_table(spark, data_dir, "application_train"), columns, "column_value"
    )
    return rank_counts(counts, ["column_name"], "column_value")


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rejection reasons of previous applications by frequency."""
    reason_col = "code_reject_reason"
    refused_df = read_table(spark, data_dir, "previous_application").filter(
        credit.is_refused()
    )
    counts = (
        refused_df.filter(F.col(reason_col).isNotNull())
        .groupBy(reason_col)
        .agg(F.count("*").alias("n"))
    )
    return rank_within(counts, [], [F.desc("n"), reason_col]).withColumn(
        "place", F.col("place").cast("int")
    )


def threshold_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and percentage of large-credit, high-income, employed and non-employed applicants."""
    return condition_shares(
        read_table(spark, data_dir, "application_train"), credit.applicant_segments()
    )


def segment_target_rates(
    spark: SparkSession,
    data_dir: str,
    segments: Sequence[str] = ("large_credit", "employed", "not_employed"),
) -> DataFrame:
    """Compare the default rates of the selected applicant segments with the overall rate."""
    conditions = credit.applicant_segments()
    segment_filters = {
        "all": F.lit(True),
        **{name: conditions[name] for name in segments},
    }
    return label_shares(
        read_table(spark, data_dir, "application_train"), segment_filters, LABEL
    )


def key_coverage(
    spark: SparkSession, data_dir: str, links: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Check referential integrity by counting the matched, parent-only and orphaned keys of each foreign key."""
    required_tables = {
        table for parent, _, children in links for table in (parent, *children)
    }
    tables = read_tables(spark, data_dir, sorted(required_tables))
    coverage = {
        parent: link_coverage(
            tables[parent], {child: tables[child] for child in children}, key
        )
        for parent, key, children in links
    }
    return union_tagged(coverage, "parent_table")


def bureau_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bureau credit ID by whether it appears in ``bureau``, ``bureau_balance`` or both."""
    presence_df = key_presence(read_tables(spark, data_dir, BUREAU_TABLES), CREDIT_ID)
    membership = F.when(~F.col("bureau"), "only_balance").when(
        ~F.col("bureau_balance"), "only_bureau"
    )
    return presence_df.select(
        CREDIT_ID, membership.otherwise("both").alias("membership")
    )


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct client, credit and loan counts of each history table without shuffling the keys."""
    counts = {
        table: approx_distinct_counts(
            df, [key for key in (CLIENT_ID, CREDIT_ID, LOAN_ID) if key in df.columns]
        )
        for table, df in read_tables(spark, data_dir, HISTORY_TABLES).items()
    }
    return union_tagged(counts, "table_name")
