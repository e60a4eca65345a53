"""A checkpointed, resumable harvest for archives too large to reprocess from scratch."""

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.plans.harvest.run import (
    CALL_SCHEMA,
    JOBS,
    get_extractors,
    read_inputs,
    read_pages,
    to_typed_calls,
)
from callsift.sources import files
from callsift.sources.batch_table import BatchTable
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import resolve_output_folder


class TargetBatch(NamedTuple):
    """Identifies the pending targets of one job and shard."""

    job: str
    shard: int


class ResumableHarvest:
    """Harvests batches of whole targets, persisting all run state in one folder.

    `pages` stores the parsed archive, so restarts skip parsing and all batches read the same snapshot. Each batch
    commits its rows to `calls` and then its targets to `finished`, using the same batch ID. Rows whose batch ID is
    not in `finished` are ignored on read and overwritten by the next batch.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, folder: str, shards_per_job: int = 1
    ) -> None:
        jobs = list(JOBS.values())
        pages_path = f"{folder}/pages"
        if files.is_committed(spark, pages_path):
            pages = spark.read.parquet(pages_path)
        else:
            pages = write_table(
                read_pages(spark, data_dir, get_extractors(jobs)), pages_path
            )
        self._inputs = read_inputs(spark, data_dir, jobs, pages)
        self._calls = BatchTable(spark, f"{folder}/calls", CALL_SCHEMA)
        self._finished = BatchTable(spark, f"{folder}/finished", "target_id BIGINT")
        unfinished = self._inputs.targets.join(
            self._finished.read(), "target_id", "left_anti"
        )
        self._unfinished = unfinished.withColumn(
            "shard", F.pmod(F.xxhash64("target_id"), shards_per_job)
        )

    def pending(self) -> list[TargetBatch]:
        """Return the batches that were pending when this run started, at most one per job and shard."""
        batches = (
            self._unfinished.where(F.col("job").isin(*JOBS))
            .select("job", "shard")
            .distinct()
        )
        return sorted(TargetBatch(*row) for row in batches.collect())

    def write_calls(self, batch: TargetBatch) -> None:
        job = JOBS[batch.job](replace(self._inputs, targets=self._targets(batch)))
        self._calls.commit(self._finished.next_batch(), to_typed_calls(job))

    def finish(self, batch: TargetBatch) -> None:
        self.write_calls(batch)
        self._finished.commit(self._finished.next_batch(), self._targets(batch))

    def run(self) -> DataFrame:
        """Process all pending batches and return the stored calls."""
        for batch in self.pending():
            self.finish(batch)
        return self.calls()

    def calls(self) -> DataFrame:
        """Return the stored calls for finished targets."""
        return self._calls.read(before=self._finished.next_batch())

    def _targets(self, batch: TargetBatch) -> DataFrame:
        return self._unfinished.where(
            (F.col("job") == batch.job) & (F.col("shard") == batch.shard)
        )


def harvest_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    shards_per_job: int = 1,
    stop_in_batch: int = 2,
) -> DataFrame:
    """Simulate failure recovery: interrupt a harvest mid-batch, resume it, and count the stored calls per target.

    The interruption occurs after batch number `stop_in_batch` writes its rows but before it is marked as finished.
    """
    folder = resolve_output_folder(spark, output, "harvest")
    interrupted = ResumableHarvest(spark, data_dir, folder, shards_per_job)
    started_batches = interrupted.pending()[:stop_in_batch]
    for batch in started_batches[:-1]:
        interrupted.finish(batch)
    if started_batches:
        interrupted.write_calls(started_batches[-1])

    calls = ResumableHarvest(spark, data_dir, folder, shards_per_job).run()
    counts = calls.groupBy("target_id").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("link").alias("n_links"),
        F.count("deadline").alias("n_deadlines"),
    )
    targets = read_table(spark, data_dir, "crawl_targets").select("target_id", "job")
    return targets.join(counts, "target_id", "left").fillna(0)
