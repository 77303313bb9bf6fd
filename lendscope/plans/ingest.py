"""Ingest source CSV files into typed tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.summaries import control_totals, distinct_counts
from lendscope.operators.unions import union_tagged
from lendscope.runtime import concurrent_map, clone_session
from lendscope.sources.csv_files import (
    SPLIT,
    UNSORTED_WRITES,
    check_quotes,
    find_csv,
    write_in_file_order,
)
from lendscope.sources.csv_lines import STATUS_OK, infer_file_schemas, parse_lines
from lendscope.sources.schemas import CLIENT_ID, APPLICATION_CSV_SCHEMA, SOURCE_TABLES
from lendscope.sources.scratch import materialize
from lendscope.sources.store import Store
from lendscope.sources.tables import ROW_NO, read_csv_table, read_table


def load_csv_folder(
    spark: SparkSession,
    csv_dir: str,
    store: Store,
    tables: Sequence[str] = SOURCE_TABLES,
    columns: Mapping[str, Mapping[str, str]] | None = None,
    infer: bool = False,
    splittable: bool = False,
) -> dict[str, DataFrame]:
    """Load each ``<table>.csv`` into a typed table in file order. The store can then be used as a ``data_dir``.

    Each source is a single file or a directory of files, and names are case-insensitive. ``columns`` maps each
    table to its column names and types; the other options are passed to ``read_csv_table``. All records in all
    files are parsed before any table is replaced, and ``csv_dir`` is not modified.
    """
    paths = {table: find_csv(spark, csv_dir, table) for table in tables}
    missing_files = [f"{table}.csv" for table, path in paths.items() if path is None]
    if missing_files:
        raise FileNotFoundError(f"{csv_dir} lacks {', '.join(missing_files)}.")

    load_session = clone_session(spark, UNSORTED_WRITES)

    def load_table(table: str, version_dir: str) -> DataFrame:
        schema = columns[table] if columns else None
        source_df = read_csv_table(
            load_session,
            paths[table],
            table,
            schema,
            infer,
            numbered=True,
            splittable=splittable,
            located=True,
        ).drop(ROW_NO)
        write_in_file_order(source_df, paths[table], version_dir)
        stored_df = spark.read.schema(source_df.drop(*SPLIT).schema).parquet(
            version_dir
        )
        check_quotes(paths[table], stored_df)
        return stored_df

    with ExitStack() as stack:
        version_dirs = {
            table: stack.enter_context(store.new_version(table)) for table in paths
        }
        return dict(
            zip(
                version_dirs,
                concurrent_map(
                    spark, lambda entry: load_table(*entry), version_dirs.items()
                ),
            )
        )


def csv_tables_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Load a directory of CSV tables with explicit or default schemas, and return control totals per column.

    ``options`` are passed to ``load_csv_folder``.
    """
    tables = load_csv_folder(
        spark, data_dir, Store.for_job(spark, "csv_tables_load", output_dir), **options
    )
    totals = {
        table: control_totals(df).join(distinct_counts(df, df.columns), "column_name")
        for table, df in tables.items()
    }
    metric_cols = (
        "n_rows",
        "n_missing",
        "n_distinct",
        "min_value",
        "max_value",
        "total_chars",
    )
    return union_tagged(totals, "table_name").select(
        "table_name", "column_name", "data_type", *metric_cols
    )


def csv_folder_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Load a directory of CSV tables with schemas inferred from all records, and return control totals per column.

    ``options`` are passed to ``load_csv_folder``.
    """
    store = Store.for_job(spark, "csv_folder_load", output_dir)
    tables = load_csv_folder(spark, data_dir, store, infer=True, **options)
    return union_tagged(
        {table: control_totals(df) for table, df in tables.items()}, "table_name"
    )


def application_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw application CSV lines into a typed table and quarantine invalid lines.

    Returns the status of every line, along with the typed fields of the valid ones.
    """
    store = Store.for_job(spark, "application_csv_ingest", output_dir)
    lines = read_table(spark, data_dir, "application_csv")
    is_valid = F.col("status") == STATUS_OK
    rejected_text = F.when(~is_valid, F.col("line_text"))
    parsed = materialize(
        parse_lines(lines, APPLICATION_CSV_SCHEMA, CLIENT_ID).withColumn(
            "line_text", rejected_text
        )
    )
    valid_df, rejected_df = store.write_all(
        {
            "applications": parsed.filter(is_valid).select(
                "line_id", *APPLICATION_CSV_SCHEMA
            ),
            "quarantine": parsed.filter(~is_valid).select(*lines.columns, "status"),
        }
    ).values()
    return valid_df.select(
        "line_id", F.lit(STATUS_OK).alias("status"), *APPLICATION_CSV_SCHEMA
    ).unionByName(rejected_df.select("line_id", "status"), allowMissingColumns=True)


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema of each source file from its header and all of its records."""
    return infer_file_schemas(read_table(spark, data_dir, "application_csv"))
