"""Spark session utilities for all jobs: shared storage, checkpointing and concurrent actions."""

from __future__ import annotations

import gc
import re
import tempfile
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

_INTERRUPTION_PATTERN = re.compile(
    r"\bcancelled\b|stopped SparkContext|SparkContext (was|has been) shut ?down"
)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        shared_dir = tempfile.mkdtemp(prefix="lendscope-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` with the given config ``overrides``, leaving concurrent jobs unaffected."""
    session = spark.newSession()
    inherited_conf = spark.conf.getAll.items() - session.conf.getAll.items()
    for name, value in [*inherited_conf, *overrides.items()]:
        if session.conf.isModifiable(name) or not name.startswith("spark."):
            session.conf.set(name, value)
    return session


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that the result survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


@cache
def settle_worker() -> None:
    """Exclude a Python worker's existing objects from garbage collection. Useful when running many short tasks.

    Spark runs garbage collection after every task, and scanning imported modules can take longer than the task itself.
    """
    gc.collect()
    gc.freeze()


def is_interruption(error: BaseException) -> bool:
    """Return whether ``error`` indicates job cancellation or SparkContext shutdown rather than a failure."""
    return bool(_INTERRUPTION_PATTERN.search(str(error)))


def concurrent_map(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run independent Spark actions concurrently, so that executors stay busy while straggler tasks finish.

    Results preserve the order of ``items``. The actions inherit the caller's job group and tags. If one fails,
    those that have not started are cancelled.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run zero-argument actions concurrently using ``concurrent_map``."""
    return concurrent_map(spark, lambda action: action(), actions)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from rows on the driver, such as fitted statistics.

    Converting through Arrow produces a local relation of known size that needs no Python worker.
    """
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(struct)), struct
    )
