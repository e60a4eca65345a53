"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Force a _SUCCESS marker for outputs whose commit is checked later, since some clusters disable it by default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path (absolute, with scheme), so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def get_total_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether a Spark write to `folder` has been committed."""
    file_system, marker = _resolve_hadoop_path(spark, f"{folder}/_SUCCESS")
    return file_system.exists(marker)


class ManagedFolders:
    """Tracks the folders it creates for later cleanup. Pre-existing folders are never deleted."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> None:
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
        if not file_system.exists(hadoop_path) and file_system.mkdirs(hadoop_path):
            self._made.add(path)

    def remove_all_but(self, paths_to_keep: Iterable[str]) -> None:
        for path in self._made.difference(paths_to_keep):
            file_system, hadoop_path = _resolve_hadoop_path(self._spark, path)
            file_system.delete(hadoop_path, True)
            self._made.remove(path)


def _create_unique_folder(spark: SparkSession, parent: str):
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{parent}/scratch-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(hadoop_path)
    return file_system, hadoop_path


def create_temp_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted on application exit. `parent` is kept."""
    file_system, hadoop_path = _create_unique_folder(spark, parent)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder under `parent` that is deleted on context exit. `parent` is kept."""
    file_system, hadoop_path = _create_unique_folder(spark, parent)
    try:
        yield hadoop_path.toString()
    finally:
        file_system.delete(hadoop_path, True)
