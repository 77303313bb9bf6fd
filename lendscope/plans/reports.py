"""Data profiling reports. Each job writes one table per report section and returns the column summary."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.arithmetic import rounded_percent
from lendscope.functions.columns import numeric_columns
from lendscope.operators.series import SeriesSet
from lendscope.operators.summaries import null_counts, describe, distinct_counts
from lendscope.operators.unions import union_tagged
from lendscope.plans import associations, bureau, counts, distributions
from lendscope.runtime import concurrent_map
from lendscope.sources.schemas import (
    BUREAU_TABLES,
    CREDIT_ID,
    ID_COLUMNS,
    LABEL,
    FOREIGN_KEYS,
    LOAN_TABLES,
)
from lendscope.sources.store import Store
from lendscope.sources.tables import read_table, read_tables

_STATISTICS = ("mean", "std", "min_value", "q25", "q50", "q75", "max_value")


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type, null count and, if numeric, descriptive statistics."""
    statistics = describe(SeriesSet.of_columns(df, numeric_columns(df))).drop("n")
    return null_counts(df).join(statistics, "column_name", "left")


def application_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profiling report for the applications: columns, class balance, outliers and target correlations."""

    def build_column_summary() -> DataFrame:
        return profile_columns(read_table(spark, data_dir, "application_train")).select(
            "column_name",
            "column_no",
            "data_type",
            _column_role().otherwise("numeric").alias("kind"),
            "n_rows",
            "n_missing",
            rounded_percent(F.col("n_missing"), F.col("n_rows")).alias(
                "missing_percent"
            ),
            *_STATISTICS,
        )

    sections = {
        "columns": build_column_summary,
        "class_shares": lambda: counts.segment_target_rates(spark, data_dir),
        "cleaning_boxes": lambda: distributions.cleaning_box_summary(spark, data_dir),
        "target_correlations": lambda: associations.top_target_correlations(
            spark, data_dir
        ),
    }
    return _write_report(
        Store.for_job(spark, "application_profile", output_dir), sections
    )


def bureau_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profiling report for both bureau tables: columns, distributions, correlations and key coverage."""
    store = Store.for_job(spark, "bureau_profile", output_dir)

    def profile_table(table: str) -> DataFrame:
        df = read_table(spark, data_dir, table)
        summary = profile_columns(df).join(
            distinct_counts(df, ID_COLUMNS), "column_name", "left"
        )
        count_cols = ("n_rows", "n_missing", "n_distinct", "missing_percent")
        return summary.select("column_name", "data_type", *count_cols, *_STATISTICS)

    def build_column_summary() -> DataFrame:
        return union_tagged(
            dict(
                zip(BUREAU_TABLES, concurrent_map(spark, profile_table, BUREAU_TABLES))
            ),
            "table_name",
        )

    sections = {
        "columns": build_column_summary,
        "levels": lambda: counts.category_frequencies(spark, data_dir, BUREAU_TABLES),
        "histograms": lambda: distributions.bureau_histograms(spark, data_dir),
        "correlated_pairs": lambda: associations.top_correlated_pairs(spark, data_dir),
        "outliers": lambda: distributions.iqr_outliers(spark, data_dir),
        "credits_per_client": lambda: bureau.credits_per_client(
            spark, data_dir, store.root
        ),
        "key_coverage": lambda: counts.key_coverage(
            spark, data_dir, [fk for fk in FOREIGN_KEYS if fk.key == CREDIT_ID]
        ),
    }
    return _write_report(store, sections)


def loan_history_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a profiling report for previous applications and their histories: columns, categories and repayment."""

    def build_column_summary() -> DataFrame:
        null_counts_by_table = {
            table: null_counts(df)
            for table, df in read_tables(spark, data_dir, LOAN_TABLES).items()
        }
        role = (
            _column_role()
            .when(F.col("n_missing") == F.col("n_rows"), "empty")
            .otherwise("numeric")
        )
        metadata_cols = ("table_name", "column_name", "column_no", "n_columns")
        return union_tagged(null_counts_by_table, "table_name").select(
            *metadata_cols,
            "data_type",
            role.alias("kind"),
            "n_rows",
            "n_missing",
            "missing_percent",
        )

    sections = {
        "columns": build_column_summary,
        "levels": lambda: counts.category_frequencies(spark, data_dir, LOAN_TABLES),
        "rejection_reasons": lambda: counts.rejection_reasons(spark, data_dir),
        "correlations": lambda: associations.correlation_matrix(
            spark, data_dir, LOAN_TABLES
        ),
        "repayment_histograms": lambda: distributions.repayment_histograms(
            spark, data_dir
        ),
    }
    return _write_report(
        Store.for_job(spark, "loan_history_profile", output_dir), sections
    )


def _column_role() -> Column:
    """Classify key, label and categorical columns with a ``when`` chain that the caller can extend."""
    name = F.col("column_name")
    return (
        F.when(name.isin(*ID_COLUMNS), "key")
        .when(name == LABEL, "label")
        .when(F.col("data_type") == "string", "categorical")
    )


def _write_report(
    store: Store, sections: Mapping[str, Callable[[], DataFrame]]
) -> DataFrame:
    """Compute and write all sections concurrently, and return the column summary."""
    section_dfs = concurrent_map(
        store.spark, lambda name: store.write(name, sections[name]()), sections
    )
    return dict(zip(sections, section_dfs))["columns"]
