"""Parquet tables that are updated batch by batch, for the incremental and streaming jobs.

Each batch writes only its changes, to its own folder, which becomes visible once Spark commits it. A crash therefore
leaves no partial batch, a retried batch overwrites only itself, and write cost is proportional to batch size. A table
must have only one writer at a time.
"""

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.operators.skew import skew_join
from callsift.sources import files
from callsift.workspace import materialize_with_metrics

BATCHES_PER_SNAPSHOT = 16


def _read_folders(
    spark: SparkSession, schema: StructType, folders: list[str]
) -> DataFrame:
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


class PartitionedLog:
    """An append-only log with numbered partitions, so that a batch reads only the partitions it needs.

    Data is never rewritten. A batch retried after a crash appends its rows again, so readers must deduplicate.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part: Column
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._part = part

    def append(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Append rows and return them with the IDs of the partitions they were written to."""
        df, partitions = self._with_parts(df)
        self._store(df)
        return df, partitions

    def append_unknown(self, df: DataFrame, keys: list[str]) -> None:
        """Append one row for each key not yet in its partition. Idempotent when retried after a crash."""
        df, partitions = self._with_parts(df)
        if partitions:
            self._store(
                df.dropDuplicates(keys).join(self.read(partitions), keys, "left_anti")
            )

    def read(self, partitions: Iterable[int | str] = ("*",)) -> DataFrame:
        folders = [
            folder
            for part in partitions
            for folder in files.glob_paths(self._spark, f"{self._path}/part={part}")
        ]
        return _read_folders(self._spark, self._schema, folders)

    def _with_parts(self, df: DataFrame) -> tuple[DataFrame, set[int]]:
        df, metrics = materialize_with_metrics(
            df.select(self._schema.names), parts=F.collect_set(self._part)
        )
        return df, set(metrics["parts"])

    def _store(self, df: DataFrame) -> None:
        partitioned_df = df.withColumn("part", self._part).hint("rebalance", "part")
        partitioned_df.write.parquet(self._path, mode="append", partitionBy="part")


class BatchTable:
    """A table of all batches' rows, combined by `merge` if given. Merging incrementally must equal merging at once.

    Merged rows are periodically compacted into a snapshot, after which earlier folders are no longer read. Those
    created by this writer are deleted one snapshot later, giving in-flight readers time to finish. The few left over
    from an earlier run are left to the storage retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        batches_per_snapshot: int = BATCHES_PER_SNAPSHOT,
    ) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._merge = merge
        self._batches_per_snapshot = batches_per_snapshot
        self._own_folders = files.ManagedFolders(spark)

    def last_batch(self) -> int | None:
        return max(self._committed("batch"), default=None)

    def next_batch(self) -> int:
        return max(self._committed("batch"), default=-1) + 1

    def commit(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write and return a batch's already merged rows. Batch IDs must increase, except when retrying a batch."""
        prior_folders = self._live_folders(before=batch_id)
        # A snapshot excludes the latest batch, which may still be retried with different rows.
        if len(prior_folders) >= self._batches_per_snapshot:
            self._own_folders.remove_all_but(
                [*prior_folders, *self._live_folders(before=None)]
            )
            self._store(self._merged(prior_folders), f"snapshot-{batch_id - 1}")
        return self._store(df.select(self.schema.names), f"batch-{batch_id}")

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state before the given batch."""
        return self._merged(self._live_folders(before))

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging, for callers that filter to a few keys first."""
        return self._scanned(self._live_folders(before))

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        self._own_folders.make(f"{self.path}/{name}")
        df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
            f"{self.path}/{name}", mode="overwrite"
        )
        return self._scanned([f"{self.path}/{name}"])

    def _scanned(self, folders: list[str]) -> DataFrame:
        return _read_folders(self.spark, self.schema, folders)

    def _merged(self, folders: list[str]) -> DataFrame:
        df = self._scanned(folders)
        return (
            self._merge(df).select(self.schema.names)
            if self._merge and len(folders) > 1
            else df
        )

    def _live_folders(self, before: int | None) -> list[str]:
        snapshots = self._committed("snapshot", before)[-1:]
        batches = [
            batch_id
            for batch_id in self._committed("batch", before)
            if not snapshots or batch_id > snapshots[0]
        ]
        return [f"{self.path}/snapshot-{n}" for n in snapshots] + [
            f"{self.path}/batch-{n}" for n in batches
        ]

    def _committed(self, prefix: str, before: int | None = None) -> list[int]:
        markers = files.glob_paths(self.spark, f"{self.path}/{prefix}-*/_SUCCESS")
        batch_ids = (
            int(marker.removesuffix("/_SUCCESS").rpartition(f"{prefix}-")[2])
            for marker in markers
        )
        return sorted(
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        )


class KeyedTable(BatchTable):
    """A table where each batch upserts by key, replacing all rows for the keys it contains. Keys must not be null."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        **options,
    ) -> None:
        data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage_schema = (
            StructType(list(data_schema))
            .add("_batch", "long")
            .add("_is_row", "boolean")
        )
        super().__init__(spark, path, storage_schema, self._newest, **options)
        self.keys = list(keys)

    def replace(
        self, batch_id: int, df: DataFrame, is_row: Column | bool = True
    ) -> None:
        """Replace all rows for the keys in `df`. A row where `is_row` is false is a tombstone, used to delete a key."""
        self.commit(
            batch_id,
            df.withColumns(
                {"_batch": F.lit(batch_id).cast("long"), "_is_row": F.lit(is_row)}
            ),
        )

    def read(self, before: int | None = None) -> DataFrame:
        return super().read(before).where("_is_row").drop("_batch", "_is_row")

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_batch_df = df.groupBy(self.keys).agg(F.max("_batch").alias("_batch"))
        return skew_join(
            df.where("_is_row"), latest_batch_df, [*self.keys, "_batch"], "left_semi"
        )
