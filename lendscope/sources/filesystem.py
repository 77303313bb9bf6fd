"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Join ``parts`` onto ``base_path``, which may be a URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_data_files(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield relative file paths under ``directory``, skipping the hidden entries that Spark ignores."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    for status in fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ():
        name = status.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from (
                f"{name}/{file}"
                for file in list_data_files(spark, join_path(directory, name))
            )
        else:
            yield name


def list_dir(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def create_temp_dir(spark: SparkSession, directory: str) -> None:
    """Create a directory that is deleted on application exit. Raise ``FileExistsError`` if the path exists."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if fs.exists(hadoop_path):
        raise FileExistsError(directory)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system. ``target`` must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"{source} could not be moved to {target}.")


def remove_dir(spark: SparkSession, directory: str) -> None:
    """Delete a directory recursively. Use only on directories that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    fs.delete(hadoop_path, True)


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(json.dumps(content, indent=1).encode()))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
