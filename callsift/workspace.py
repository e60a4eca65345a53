"""Folders for intermediate and default outputs, inside the shared folder named by `spark.checkpoint.dir`.

Intermediate results are written tables rather than cached blocks: they outlive any executor, cut the lineage, are read
column by column, and have a true size on which Spark can decide whether to broadcast them.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from callsift.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder accessible to all executors. Only local sessions may fall back to a temporary folder."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="callsift-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return the path of subfolder `name` under `output`, which defaults to a new folder in the shared folder.

    Jobs overwrite only their own subfolders, never `output` itself, so they can all share one output folder.
    """
    parent = (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )
    return f"{parent}/{name}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder that is deleted when the enclosing `scratch_scope` exits, or else at application exit."""
    if scope_folder := _scope_folder.get():
        return f"{scope_folder}/{uuid.uuid4().hex}"
    return files.create_temp_folder(spark, get_shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so they do not accumulate in a long-running stream."""
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing them to a scratch table and reading it back."""
    return _write_and_read_back(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete the intermediate scratch tables it created."""
    path = create_scratch_folder(spark)
    with scratch_scope(spark):
        return _write_and_read_back(build_df(), path)


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="append")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `rows` and count them in the same pass."""
    materialized, metrics = materialize_with_metrics(rows, n_rows=F.count("*"))
    return materialized, metrics["n_rows"]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
