"""Compact the capture archive, retaining the captures needed to rebuild current and month-end reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.times import truncate_to_month
from callsift.operators.membership import apply_bloom_prefilter
from callsift.operators.pages import CAPTURE_ORDER, is_ok
from callsift.sources import files
from callsift.sources.sinks import write_table
from callsift.sources.tables import SCHEMAS, read_table
from callsift.workspace import (
    materialize_with_count,
    materialize_with_metrics,
    resolve_output_folder,
)

DEFAULT_CUTOFF = date(2025, 6, 1)
# The derived columns let the retention policy run without reading any HTML.
ARCHIVE_SCHEMA = (
    f"{SCHEMAS['captures']}, is_ok BOOLEAN, html_bytes BIGINT, fetch_month DATE"
)


class CompactedArchive:
    """An archive of full, deduplicated captures, partitioned by fetch month. Supports only one writer at a time.

    Compaction commits the rewritten partitions to a write-ahead journal before overwriting the originals. If it is
    interrupted after the commit, readers load those partitions from the journal and the next write finishes the job.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._journal = f"{folder}/_thinnings"

    def read(self) -> DataFrame:
        staging_path = f"{self._open_entry()}/kept"
        if not files.is_committed(self._spark, staging_path):
            return self._months_in(self._folder)
        months = [
            date.fromisoformat(path.rpartition("=")[2])
            for path in files.glob_paths(self._spark, f"{staging_path}/*=*")
        ]
        return (
            self._months_in(self._folder)
            .where(~F.col("fetch_month").isin(months))
            .union(self._months_in(staging_path))
        )

    def add(self, captures: DataFrame) -> None:
        """Append previously unseen captures. Captures removed by compaction are not reinserted."""
        self._finish_thinning()
        new_rows = captures
        if files.glob_paths(self._spark, f"{self._folder}/fetch_month=*"):
            known_ids = self.read().select("capture_id")
            if expired_paths := files.glob_paths(
                self._spark, f"{self._journal}/*/expired"
            ):
                known_ids = known_ids.union(
                    self._spark.read.schema(known_ids.schema).parquet(*expired_paths)
                )
            new_ids, n_new = materialize_with_count(
                captures.select("capture_id").subtract(known_ids)
            )
            if not n_new:
                return
            new_rows = apply_bloom_prefilter(
                captures, new_ids, "capture_id", n_new
            ).join(new_ids, "capture_id", "left_semi")
        new_rows = new_rows.dropDuplicates(["capture_id"])
        html_bytes = F.octet_length("html").cast("long")
        new_rows = new_rows.withColumns(
            {
                "is_ok": is_ok(),
                "html_bytes": html_bytes,
                "fetch_month": truncate_to_month("fetched_at"),
            }
        )
        new_rows.write.parquet(self._folder, mode="append", partitionBy="fetch_month")

    def judged(self, cutoff: date) -> DataFrame:
        """Return the stored captures with `kept_as`: the first matching retention reason, or null if expired."""
        sort_key = F.struct(*CAPTURE_ORDER)
        monthly = self.read().groupBy("url", "fetch_month")
        monthly = monthly.agg(
            F.max(sort_key).alias("last"),
            F.max(F.when(F.col("is_ok"), sort_key)).alias("ok"),
        )
        # Each URL has one row per month here, so the window partitions are small.
        url_window = Window.partitionBy("url")
        monthly = monthly.withColumns(
            {
                "latest": F.max("last").over(url_window),
                "last_ok": F.max("ok").over(url_window),
            }
        )
        retained_keys = F.array_distinct(
            F.array_compact(
                F.array("last", F.when(F.expr("ok = last_ok"), F.col("ok")))
            )
        )
        retention_flags = monthly.withColumn(
            "mark", F.explode(retained_keys)
        ).selectExpr(
            "mark.capture_id",
            "mark = latest AS is_latest",
            "mark = last_ok AS is_last_ok",
            "mark = last AS ends_month",
        )
        retention_reason = (
            F.when(F.col("is_latest"), "latest")
            .when(F.col("is_last_ok"), "last_ok")
            .when(F.col("fetched_at") >= F.lit(cutoff).cast("timestamp_ntz"), "recent")
            .when(F.col("ends_month"), "month_end")
        )
        return (
            self.read()
            .join(retention_flags, "capture_id", "left")
            .withColumn("kept_as", retention_reason)
        )

    def thin(self, cutoff: date) -> None:
        """Delete expired captures, rewriting only the partitions that contain them."""
        self._finish_thinning()
        classified, metrics = materialize_with_metrics(
            self.judged(cutoff).select("capture_id", "fetch_month", "kept_as"),
            n_kept=F.count("kept_as"),
            months=F.collect_set(
                F.when(F.isnull("kept_as"), F.col("fetch_month").cast("string"))
            ),
        )
        if not metrics["months"]:
            return
        is_affected = F.col("fetch_month").isin(
            [date.fromisoformat(month) for month in metrics["months"]]
        )
        retained_ids = classified.where(is_affected & F.isnotnull("kept_as")).select(
            "capture_id"
        )
        candidates = apply_bloom_prefilter(
            self.read().where(is_affected),
            retained_ids,
            "capture_id",
            metrics["n_kept"],
        )
        entry_path = self._open_entry()
        staging_folders = files.ManagedFolders(self._spark)
        write_table(
            classified.where(F.isnull("kept_as")).select("capture_id"),
            f"{entry_path}/expired",
        )
        staging_folders.make(f"{entry_path}/kept")
        write_table(
            candidates.join(retained_ids, "capture_id", "left_semi"),
            f"{entry_path}/kept",
            ["fetch_month"],
        )
        self._finish_thinning()
        staging_folders.remove_all_but([])

    def _months_in(self, folder: str) -> DataFrame:
        return self._spark.read.schema(ARCHIVE_SCHEMA).parquet(folder)

    def _open_entry(self) -> str:
        n_completed = len(
            files.glob_paths(self._spark, f"{self._journal}/*/done/_SUCCESS")
        )
        return f"{self._journal}/{n_completed}"

    def _finish_thinning(self) -> None:
        entry_path = self._open_entry()
        if files.is_committed(self._spark, f"{entry_path}/kept"):
            writer = self._months_in(f"{entry_path}/kept").write.option(
                "partitionOverwriteMode", "dynamic"
            )
            writer.parquet(self._folder, mode="overwrite", partitionBy="fetch_month")
            write_table(self._spark.range(0), f"{entry_path}/done")


def archive_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
    thin_only: bool = False,
) -> DataFrame:
    """Copy captures into an archive, delete expired ones from it, and return the rest with their retention reason.

    A capture is retained if it is its URL's 'latest' or 'last_ok', is 'recent' (fetched on or after `cutoff`), or is
    its URL's last in a month ('month_end'). This preserves the current and month-end snapshots of every page.
    `thin_only` skips the copy. A run with no new or expired captures writes no files.
    """
    archive = CompactedArchive(
        spark, resolve_output_folder(spark, output, "thinned-archive")
    )
    if not thin_only:
        archive.add(read_table(spark, data_dir, "captures"))
    archive.thin(cutoff)
    return archive.judged(cutoff).select(
        "capture_id", "url", "fetched_at", "status", "kept_as", "html_bytes"
    )
