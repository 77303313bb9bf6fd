"""Streaming source for Parquet files arriving in a directory."""

from __future__ import annotations

import math
from itertools import islice

from pyspark.sql import DataFrame

from lendscope.functions.columns import nan_to_null
from lendscope.sources.filesystem import list_data_files, exists, is_dir
from lendscope.sources.scratch import materialize
from lendscope.sources.store import Store
from lendscope.sources.tables import find_parquet, read_raw_table

# Split a file backlog into about this many micro-batches, so an interruption loses only part of the work.
NUM_BATCHES = 3
_MAX_FILES_PER_BATCH = 1_000
# By default Spark skips files over a week older than the newest one, which could exclude moved or copied files.
_MAX_FILE_AGE = "36500d"
_STAGING_DIR = "deliveries"


def read_file_stream(
    store: Store, data_dir: str, table: str, arrivals_dir: str | None = None
) -> DataFrame:
    """Stream the files under ``arrivals_dir`` recursively, using the schema of ``table`` and converting NaN to null.

    Without ``arrivals_dir``, read from the table's own directory, regardless of its file count. Tables in other
    layouts (a single file, CSV or a version written by a load job) are first staged with ``stage_new_rows``.
    """
    spark = store.spark
    table_df = read_raw_table(spark, data_dir, table)
    source_dir = str(
        arrivals_dir
        or _find_source_dir(store, data_dir, table)
        or stage_new_rows(table_df, store)
    )
    files = list(
        islice(list_data_files(spark, source_dir), NUM_BATCHES * _MAX_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(table_df.schema).options(
        maxFilesPerTrigger=max(len(files) // NUM_BATCHES, 1),
        maxFileAge=_MAX_FILE_AGE,
        # Partition discovery already scans column=value directories; recursive lookup would lose their values.
        recursiveFileLookup=not any("=" in file.rpartition("/")[0] for file in files),
    )
    return nan_to_null(reader.parquet(source_dir))


def stage_new_rows(df: DataFrame, store: Store) -> str:
    """Append unstaged rows to the store's staging directory as several files, and return its path.

    Idempotent: rerunning after a failure or after the table has grown never stages a row twice.
    """
    staging_dir = store.path(_STAGING_DIR)
    if exists(store.spark, staging_dir):
        df = materialize(
            df.exceptAll(store.spark.read.schema(df.schema).parquet(staging_dir))
        )
        if df.isEmpty():
            return staging_dir
    df.write.mode("append").option(
        "maxRecordsPerFile", math.ceil(df.count() / NUM_BATCHES)
    ).parquet(staging_dir)
    return staging_dir


def _find_source_dir(store: Store, data_dir: str, table: str) -> str | None:
    """Return the ``<table>.parquet`` directory, or None if there is none or the stream already uses staged files."""
    path = find_parquet(store.spark, data_dir, table) or ""
    is_parquet_dir = path.endswith(".parquet") and is_dir(store.spark, path)
    return (
        path
        if is_parquet_dir and not exists(store.spark, store.path(_STAGING_DIR))
        else None
    )
