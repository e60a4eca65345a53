"""Base classes and shared helpers for the streaming jobs.

Captures can be duplicated or arbitrarily late, so only an `EventTimeJob` uses a watermark to drop rows or evict state.
Stateful jobs should run with the RocksDB state store, as configured by `build_session`.
"""

from itertools import pairwise
from math import ceil
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from callsift.sources import files
from callsift.sources.tables import SCHEMAS, read_table, table_path
from callsift.workspace import resolve_output_folder, scratch_scope

DEDUPLICATION_SALT_BUCKETS = 64
REPLAY_DELIVERIES = 3
ARCHIVE_BYTES_PER_STATE_PARTITION = 128 << 20
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


class StreamJob:
    """A job that updates a stored result as capture files arrive. `folder` holds the result, state and checkpoint."""

    name: ClassVar[str]
    needs_order_of_arrival: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        raise NotImplementedError

    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""
        raise NotImplementedError

    def start(
        self,
        input_path: str,
        trigger_interval: str | None = None,
        files_per_batch: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Resume from the checkpoint and process all available files, or keep polling if `trigger_interval` is set.

        `state_partitions` cannot change after the first start. It defaults to the session's shuffle partition count.
        """
        reader = self.spark.readStream.schema(SCHEMAS["captures"])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = self.writer(reader.parquet(input_path)).option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        # A query copies the session config when it starts, so the original value can be restored immediately.
        original_partitions = self.spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        self.spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions
        )
        try:
            return writer.start()
        finally:
            self.spark.conf.set(SHUFFLE_PARTITIONS_SETTING, original_partitions)

    def catch_up(self, input_path: str, **options: int) -> None:
        self.start(input_path, **options).awaitTermination()

    @classmethod
    def deliveries(cls, captures: DataFrame, count: int) -> list[DataFrame]:
        """Split captures into roughly equal arrival date ranges. Each range filter is pushed down to the scan."""
        stored_at = F.col("stored_at")
        first_day, last_day = map(
            F.lit,
            captures.agg(
                F.to_date(F.min(stored_at)), F.to_date(F.max(stored_at))
            ).first(),
        )
        offsets = (
            ((F.date_diff(last_day, first_day) + 1) * i / count).cast("int")
            for i in range(count + 1)
        )
        bounds = (
            F.date_add(first_day, offset).cast("timestamp_ntz") for offset in offsets
        )
        return [
            captures.where((stored_at >= start) & (stored_at < end))
            for start, end in pairwise(bounds)
        ]

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data_dir: str,
        output: str | None = None,
        n_batches: int = REPLAY_DELIVERIES,
    ) -> DataFrame:
        """Replay the whole archive through the job in several batches.

        The archive is streamed in place if it has enough files and the job accepts unordered input. Otherwise it is
        split by arrival time and staged in an inbox folder, and the job is stopped and restarted after each batch.
        """
        folder = resolve_output_folder(spark, output, cls.name)
        archive_path = table_path(data_dir, "captures")
        captures = read_table(spark, data_dir, "captures")
        # AQE does not coalesce streaming shuffle partitions, and every state partition writes files in every batch.
        partitions_by_size = (
            files.get_total_bytes(spark, archive_path)
            // ARCHIVE_BYTES_PER_STATE_PARTITION
        )
        n_partitions = min(
            max(partitions_by_size, spark.sparkContext.defaultParallelism),
            int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING)),
        )
        if (
            not cls.needs_order_of_arrival
            and (n_files := len(captures.inputFiles())) >= n_batches
        ):
            files_per_batch = ceil(n_files / n_batches)
            cls(spark, data_dir, folder).catch_up(
                archive_path,
                files_per_batch=files_per_batch,
                state_partitions=n_partitions,
            )
        else:
            for batch_df in cls.deliveries(captures, n_batches):
                batch_df.write.parquet(f"{folder}/inbox", mode="append")
                cls(spark, data_dir, folder).catch_up(
                    f"{folder}/inbox", state_partitions=n_partitions
                )
        return cls(spark, data_dir, folder).result()


class AppendOnlyJob(StreamJob):
    """A job whose output rows are immutable. Spark's file sink commits each row exactly once."""

    schema: ClassVar[str]

    def rows(self, captures: DataFrame) -> DataFrame:
        raise NotImplementedError

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        return (
            self.rows(captures)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/result")
        )

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/result")


class UpsertJob(StreamJob):
    """A job whose batches may update stored rows. Writes must be idempotent, as a batch may be rerun after a crash."""

    output_mode: ClassVar[str] = "update"

    def changes(self, captures: DataFrame) -> DataFrame:
        """Transform the captures into the stream whose micro-batches are passed to `apply`."""
        raise NotImplementedError

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        raise NotImplementedError

    def writer(self, captures: DataFrame) -> DataStreamWriter:
        def process_batch(changes: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(changes, batch_id)

        return (
            self.changes(captures)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class EventTimeJob(UpsertJob):
    """A job that appends each row once it is final in event time, then evicts the associated state.

    Capture files must be delivered in `stored_at` order. Rows behind the watermark are treated as redeliveries and
    dropped; they are counted in the query's progress metrics.
    """

    needs_order_of_arrival = True
    output_mode = "append"


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, from the first batch in which the key appears.

    Streaming deduplication has no map-side step, so all rows of a hot key would be shuffled to one task. To avoid that
    skew, rows are first deduplicated within salt buckets derived from the input partition ID.
    """
    salt = F.spark_partition_id() % DEDUPLICATION_SALT_BUCKETS
    return (
        df.withColumn("_lane", salt)
        .dropDuplicates([key, "_lane"])
        .drop("_lane")
        .dropDuplicates([key])
    )
