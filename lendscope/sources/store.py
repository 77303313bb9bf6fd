"""Versioned storage for job outputs."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lendscope.functions.columns import column
from lendscope.runtime import concurrent_map, get_shared_dir
from lendscope.sources.filesystem import (
    list_data_files,
    exists,
    join_path,
    list_dir,
    read_json,
    write_json,
)

_log = logging.getLogger(__name__)

_COMPLETE = "_COMPLETE"
_DOCUMENT_FILE = "document.json"


@dataclass(frozen=True)
class Store:
    """A versioned store of named tables, documents and models under one root directory.

    Each write goes to a new ``<name>/v<number>`` directory and is committed with a marker file; readers use the
    latest committed version. A rerun therefore replaces a table atomically, a failed run leaves the previous
    version intact, and nothing is ever deleted. Only one job may write to a store at a time.
    """

    spark: SparkSession
    root: str

    @classmethod
    def for_job(
        cls, spark: SparkSession, job_name: str, output_dir: str | None = None
    ) -> Store:
        """Return the store at ``output_dir``, defaulting to a new one in the cluster's shared directory."""
        root = output_dir or join_path(
            get_shared_dir(spark), "lendscope", f"{job_name}-{uuid.uuid4().hex}"
        )
        _log.info("%s writes to %s", job_name, root)
        return cls(spark, str(root))

    def path(self, *parts: str) -> str:
        """Build a path under the store root."""
        return join_path(self.root, *parts)

    def child(self, name: str) -> Store:
        """Return a store rooted at the subdirectory ``name``."""
        return Store(self.spark, self.path(name))

    def names(self) -> list[str]:
        """Return the sorted names of all entries, including uncommitted ones."""
        return list_dir(self.spark, self.root)

    def find(self, name: str) -> str | None:
        """Return the path of the latest committed version of ``name``, or None if there is none."""
        version_dirs = (
            self.path(name, f"v{version}")
            for version in sorted(self._versions(name), reverse=True)
        )
        return next(
            (
                path
                for path in version_dirs
                if exists(self.spark, join_path(path, _COMPLETE))
            ),
            None,
        )

    def latest(self, name: str) -> str:
        """Return the path of the latest committed version of ``name``, or raise ``FileNotFoundError``."""
        version_dir = self.find(name)
        if version_dir is None:
            raise FileNotFoundError(f"{self.root} holds no complete version of {name}.")
        return version_dir

    @contextmanager
    def new_version(self, name: str) -> Iterator[str]:
        """Yield the path for the next version of ``name``, and commit that version if the block succeeds."""
        version_dir = self.path(name, f"v{max(self._versions(name), default=0) + 1}")
        yield version_dir
        write_json(self.spark, join_path(version_dir, _COMPLETE), {"name": name})

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as Parquet and return a DataFrame backed by the written files."""
        with self.new_version(name) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_partitioned(
        self, name: str, df: DataFrame, partition_columns: Sequence[str]
    ) -> DataFrame:
        """Write ``df`` as Parquet partitioned by the given columns and read it back. Empty tables keep their schema."""
        with self.new_version(name) as version_dir:
            df.write.partitionBy(*partition_columns).parquet(version_dir)
            if not any(list_data_files(self.spark, version_dir)):
                df.limit(0).write.mode("append").parquet(version_dir)
        return (
            self.spark.read.schema(df.schema)
            .parquet(version_dir)
            .select(*map(column, df.columns))
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        return dict(
            zip(
                tables,
                concurrent_map(
                    self.spark, lambda entry: self.write(*entry), tables.items()
                ),
            )
        )

    def read(self, name: str) -> DataFrame:
        """Read the latest committed version of the table ``name``."""
        return self.spark.read.parquet(self.latest(name))

    def write_document(self, name: str, content: Any) -> None:
        """Write a small JSON document as a new version of ``name``."""
        with self.new_version(name) as version_dir:
            write_json(self.spark, join_path(version_dir, _DOCUMENT_FILE), content)

    def read_document(self, name: str) -> Any:
        """Read the latest committed version of the JSON document ``name``."""
        return read_json(self.spark, join_path(self.latest(name), _DOCUMENT_FILE))

    def _versions(self, name: str) -> list[int]:
        entries = list_dir(self.spark, self.path(name))
        return [int(entry[1:]) for entry in entries if re.fullmatch(r"v[0-9]+", entry)]
