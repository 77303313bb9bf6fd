"""Streaming upsert and append sinks. Both apply each micro-batch exactly once, even across restarts."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from lendscope.sources.filesystem import remove_dir
from lendscope.sources.store import Store

_CHANGES = "changes"
_SNAPSHOT = "snapshot"
_BATCH = "_batch"
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table backed by plain Parquet, with one current row per key.

    An upsert writes only the rows of its batch, so its cost is independent of the table size. Every
    ``snapshot_every`` batches, the table is compacted into a snapshot. Reads return the latest change per key since
    that snapshot, plus the snapshot's rows for all other keys.

    Directories written by this instance are deleted once they predate its last ``keep_snapshots`` snapshots.
    Retaining two lets in-flight reads of the previous snapshot finish; None disables cleanup.
    """

    store: Store
    keys: Sequence[str]
    snapshot_every: int = 16
    keep_snapshots: int | None = 2
    _written: list[tuple[str, str]] = field(
        default_factory=list, init=False, repr=False
    )

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        """Insert or replace the rows of a micro-batch. A retried batch supersedes its previous attempt."""
        self._write(
            batch_id,
            _CHANGES,
            batch_df.withColumn(_BATCH, F.lit(batch_id).cast("bigint")),
        )
        if (batch_id + 1) % self.snapshot_every == 0:
            self._write(batch_id, _SNAPSHOT, self.read())
            self._remove_superseded()

    def is_written(self) -> bool:
        """Return whether any batch has been committed."""
        return any(self._live_folders())

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        spark, (snapshot_dir, change_dirs) = self.store.spark, self._live_folders()
        if not change_dirs:
            return spark.read.parquet(snapshot_dir)
        changes_df = spark.read.parquet(*change_dirs)
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc(_BATCH))
        )
        latest_df = (
            changes_df.withColumn("_age", recency_rank)
            .filter("_age = 1")
            .drop("_age", _BATCH)
        )
        if snapshot_dir is None:
            return latest_df
        snapshot_df = spark.read.parquet(snapshot_dir)
        join_condition = [
            snapshot_df[key].eqNullSafe(changes_df[key]) for key in self.keys
        ]
        return (
            snapshot_df.join(changes_df, join_condition, "left_anti")
            .select(*latest_df.columns)
            .union(latest_df)
        )

    def _write(self, batch_id: int, kind: str, df: DataFrame) -> None:
        with self.store.new_version(_batch_entry_name(batch_id, kind)) as version_dir:
            df.write.parquet(version_dir)
        self._written.append((kind, version_dir))

    def _remove_superseded(self) -> None:
        snapshot_indices = [
            index for index, (kind, _) in enumerate(self._written) if kind == _SNAPSHOT
        ]
        if self.keep_snapshots and len(snapshot_indices) >= self.keep_snapshots:
            for _ in range(snapshot_indices[-self.keep_snapshots]):
                remove_dir(self.store.spark, self._written.pop(0)[1])

    def _live_folders(self) -> tuple[str | None, list[str]]:
        """Return the directories of the latest committed snapshot and of the changes committed after it."""
        change_dirs = []
        for name in reversed(self.store.names()):
            if version_dir := self.store.find(name):
                if name.endswith(_SNAPSHOT):
                    return version_dir, change_dirs
                change_dirs.append(version_dir)
        return None, change_dirs


def upsert_available(
    updates_df: DataFrame, store: Store, name: str, keys: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregation over all available files and return the updated table.

    Each micro-batch upserts its changed rows by ``keys``.
    """
    table = KeyedTable(store.child(name), keys)
    _run_streaming_query(
        updates_df.writeStream.outputMode("update").foreachBatch(table.upsert),
        store,
        name,
    )
    return (
        table.read()
        if table.is_written()
        else store.spark.createDataFrame([], updates_df.schema)
    )


def append_available(stream_df: DataFrame, store: Store, name: str) -> DataFrame:
    """Append a stream to a Parquet table until all available files are processed, and return the table."""
    _run_streaming_query(
        stream_df.writeStream.format("parquet").option("path", store.path(name)),
        store,
        name,
    )
    return store.spark.read.schema(stream_df.schema).parquet(store.path(name))


def _run_streaming_query(writer: DataStreamWriter, store: Store, name: str) -> None:
    with _use_rocksdb_state_store(store.spark):
        query = (
            writer.option("checkpointLocation", store.path("progress", name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for queries started in this block, unless a provider is already configured.

    Spark's default provider keeps all state on the heap, which is faster only as long as it fits in memory.
    """
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def _batch_entry_name(batch_id: int, kind: str) -> str:
    """Build an entry name that sorts by batch ID, with each batch's snapshot after its changes."""
    return f"{batch_id:012d}-{kind}"
