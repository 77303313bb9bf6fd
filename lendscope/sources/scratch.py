"""Shared scratch storage for temporary data that lasts until the application exits."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lendscope.runtime import get_shared_dir
from lendscope.sources.filesystem import join_path, create_temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path accessible to all executors. Its contents are deleted on application exit."""
    scratch_dir = join_path(
        get_shared_dir(spark), "lendscope", f"scratch-{uuid.uuid4().hex}"
    )
    create_temp_dir(spark, scratch_dir)
    return join_path(scratch_dir, "data")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared Parquet storage and read it back, so it is computed once and survives executor loss."""
    scratch_path = new_scratch_path(df.sparkSession)
    df.write.parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)
