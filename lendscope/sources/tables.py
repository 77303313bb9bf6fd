"""Readers for the lender's tables in a data directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.columns import nan_to_null
from lendscope.runtime import concurrent_map
from lendscope.sources.csv_files import find_csv, read_csv
from lendscope.sources.filesystem import exists, is_dir, join_path
from lendscope.sources.schemas import TABLE_SCHEMAS, ROW_ORDER
from lendscope.sources.store import Store

ROW_NO = "_row_no"


def read_csv_table(
    spark: SparkSession,
    path: str,
    table: str,
    columns: Mapping[str, str] | None = None,
    infer_schema: bool = False,
    numbered: bool = False,
    splittable: bool = False,
    located: bool = False,
) -> DataFrame:
    """Read a source table from CSV. If ``row_order`` is required but missing, derive it from the file order.

    Args:
        columns: Column names and types to read. Defaults to all columns.
        infer_schema: Infer types from the files, even for the standard columns.
        numbered: Append ``ROW_NO``, each row's position across the files.
        located: Append columns identifying each row's source file and split.
    """
    standard_schema = TABLE_SCHEMAS.get(table, {})
    types = {} if infer_schema else standard_schema
    order = ROW_NO if numbered else ROW_ORDER if ROW_ORDER in standard_schema else None
    df = read_csv(
        spark,
        path,
        columns,
        known_types=types,
        order_column=order,
        splittable=splittable,
        located=located,
    )
    if ROW_ORDER in standard_schema and ROW_ORDER not in df.columns:
        df = df.select(F.col(ROW_NO).alias(ROW_ORDER), "*")
    return df


def find_parquet(spark: SparkSession, data_dir: str, table: str) -> str | None:
    """Return the path of ``<table>.parquet``, falling back to the latest version written by a load job, if any."""
    path = join_path(data_dir, f"{table}.parquet")
    return path if exists(spark, path) else Store(spark, data_dir).find(table)


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table as stored, from Parquet if available and otherwise from ``<table>.csv``."""
    parquet_path = find_parquet(spark, data_dir, table)
    if parquet_path:
        return spark.read.parquet(parquet_path)
    csv_path = find_csv(spark, data_dir, table)
    if csv_path is None:
        raise FileNotFoundError(
            f"{data_dir} holds no table {table}, neither as Parquet nor as CSV."
        )
    return read_csv_table(spark, csv_path, table)


def read_first_rows(
    spark: SparkSession, data_dir: str, table: str, n_rows: int
) -> DataFrame:
    """Read the first ``n_rows`` rows, ordered by file path and position in the file, numbered from 1 in ``ROW_NO``.

    For Parquet tables, only as many files are opened as needed.
    """
    df = read_raw_table(spark, data_dir, table)
    parquet_path = find_parquet(spark, data_dir, table)
    if parquet_path is None:
        numbered_df = read_csv_table(
            spark, find_csv(spark, data_dir, table), table, numbered=True
        )
        return numbered_df.filter(F.col(ROW_NO) <= n_rows)
    rows_read = 0
    result_df = df.withColumn(ROW_NO, F.lit(0)).limit(0)
    for file in sorted(map(unquote, df.inputFiles())):
        if rows_read == n_rows:
            break
        reader = spark.read.schema(df.schema).option(
            "basePath", parquet_path if is_dir(spark, parquet_path) else data_dir
        )
        file_df = reader.parquet(file).withColumn(
            ROW_NO, F.col("_metadata.row_index") + rows_read + 1
        )
        result_df = result_df.union(file_df.filter(F.col(ROW_NO) <= n_rows))
        rows_read += len(file_df.select(ROW_NO).take(n_rows - rows_read))
    return result_df


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table and convert NaN values to null."""
    return nan_to_null(read_raw_table(spark, data_dir, table))


def read_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name, listing their files concurrently."""
    return dict(
        zip(
            tables,
            concurrent_map(
                spark, lambda table: read_table(spark, data_dir, table), tables
            ),
        )
    )
