"""Incremental refresh of the catalog report from newly ingested captures."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.operators.ordering import keep_last
from callsift.operators.pages import CAPTURE_ORDER, get_latest_captures, with_base_url
from callsift.operators.skew import fan_out_join, skew_join
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.job import HarvestInputs
from callsift.sources.batch_table import BatchTable, KeyedTable
from callsift.sources.tables import read_table
from callsift.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    scratch_scope,
)

REPORT_SCHEMA = """
    target_id BIGINT, pos INT, title STRING, journal STRING, deadline STRING, link STRING, summary STRING,
    changed_in DATE"""
PAGE_COLUMNS = ("url", *CAPTURE_ORDER, "has_page", "catalog_cards", "catalog_summary")


class CatalogRefresh:
    """Applies monthly batches of new captures to a stored report.

    Only new captures are parsed, and a target is recomputed only for months with a new capture of its listing or one
    of its detail pages. All pending months are computed in a single plan and then committed in order. Each report
    commit uses YYYYMM as its batch ID and also serves as the checkpoint for that month.
    """

    def __init__(self, spark: SparkSession, targets: DataFrame, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._targets = targets.where(F.col("job") == CatalogJob.name)
        self.report = KeyedTable(
            spark, f"{folder}/report", REPORT_SCHEMA, ["target_id"]
        )

    def catch_up(self, captures: DataFrame) -> None:
        """Apply pending `stored_at` months, reprocessing the last committed month in case it has new captures."""
        if last_applied := self.report.last_batch():
            captures = captures.where(
                F.col("stored_at")
                >= F.lit(_batch_start_date(last_applied)).cast("timestamp_ntz")
            )
        batched = captures.withColumn(
            "batch", F.year("stored_at") * 100 + F.month("stored_at")
        )
        with scratch_scope(self._spark):
            parsed = get_latest_captures(
                batched, *CatalogJob.extractors, within=["batch"]
            ).select("batch", *PAGE_COLUMNS)
            new_pages, metrics = materialize_with_metrics(
                parsed, batches=F.collect_set("batch")
            )
            if batches := sorted(metrics["batches"]):
                self._apply(new_pages, batches)

    def _apply(self, new_pages: DataFrame, batches: list[int]) -> None:
        page_table = BatchTable(
            self._spark, f"{self._folder}/pages", new_pages.schema, _latest
        )
        all_pages = page_table.unmerged(before=batches[0]).unionByName(new_pages)
        existing = self.report.read(before=batches[0])

        def commit_pages() -> None:
            for batch in batches:
                page_table.commit(batch, new_pages.where(F.col("batch") == batch))

        changes, _ = run_concurrently(
            self._spark,
            partial(self._changes, existing, all_pages, new_pages, batches),
            commit_pages,
        )
        for batch in batches:
            updates = changes.where(F.col("batch") == batch).withColumn(
                "changed_in", F.lit(_batch_start_date(batch))
            )
            self.report.replace(batch, updates, is_row=F.isnotnull("pos"))

    def _changes(
        self,
        existing: DataFrame,
        all_pages: DataFrame,
        new_pages: DataFrame,
        batches: list[int],
    ) -> DataFrame:
        """Return replacement rows per `batch` and changed target, or a tombstone (null `pos`) if no rows remain."""
        target_urls = self._targets.select("target_id", "start_url").union(
            existing.select("target_id", "link")
        )
        affected = skew_join(
            target_urls.toDF("target_id", "url"),
            new_pages.select("url"),
            "url",
            "left_semi",
        )
        dependencies = materialize(
            _get_dependency_urls(
                self._targets.join(affected, "target_id", "left_semi"), all_pages
            )
        )
        target_batches = (
            skew_join(dependencies, new_pages.select("url", "batch"), "url", "inner")
            .select("target_id", "batch")
            .distinct()
        )
        pages = _get_page_snapshots(
            all_pages.join(dependencies, "url", "left_semi"), batches
        )
        target_batches, pages = run_concurrently(
            self._spark,
            partial(materialize, target_batches),
            partial(materialize, pages),
        )
        recomputed = CatalogJob(
            HarvestInputs(
                self._targets.join(target_batches, "target_id"),
                pages,
                editions=["batch"],
            )
        ).report()
        return materialize(
            _get_changed_states(
                existing.withColumn("batch", F.lit(0)), recomputed, target_batches
            )
        )


def _batch_start_date(batch: int) -> date:
    return date(*divmod(batch, 100), 1)


def _latest(captures: DataFrame) -> DataFrame:
    return keep_last(captures, ["url"], CAPTURE_ORDER)


def _get_dependency_urls(targets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return `target_id` and `url` for each target's listing and every page linked from any known version of it."""
    listings = pages.select(
        F.col("url").alias("start_url"), F.col("catalog_cards.href").alias("hrefs")
    )
    links = F.array_append(
        F.transform("hrefs", lambda href: prepend_base_url("base", href)),
        F.col("start_url"),
    )
    return fan_out_join(targets, listings, ["start_url"], "target_id").select(
        "target_id", F.explode(links).alias("url")
    )


def _get_page_snapshots(pages: DataFrame, batches: list[int]) -> DataFrame:
    """Return the latest capture of each URL as of each batch."""
    snapshot_batch = F.explode(
        F.filter(F.lit(batches), lambda batch: batch >= F.col("batch"))
    )
    return keep_last(
        pages.withColumn("batch", snapshot_batch), ["batch", "url"], CAPTURE_ORDER
    )


def _get_changed_states(
    existing: DataFrame, recomputed: DataFrame, target_batches: DataFrame
) -> DataFrame:
    keys = ["target_id", "batch"]
    row = F.struct("pos", *CatalogJob.headers).alias("row")
    rows = (
        existing.select(*keys, row)
        .union(recomputed.select(*keys, row))
        .union(target_batches.select(*keys, F.lit(None)))
    )
    # A state holds one page's cards and a target has one state per month, so each group and window fits in a task.
    states = (
        rows.repartition("target_id")
        .groupBy(keys)
        .agg(F.sort_array(F.collect_list("row")).alias("rows"))
    )
    previous_rows = F.coalesce(
        F.lag("rows").over(Window.partitionBy("target_id").orderBy("batch")), F.array()
    )
    changed = states.withColumn("differs", F.col("rows") != previous_rows).where(
        "differs AND batch > 0"
    )
    return changed.select(*keys, F.inline_outer("rows"))


def incremental_catalog_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored catalog report in monthly batches. `changed_in` is the month a target last changed."""
    targets = with_base_url(
        read_table(spark, data_dir, "crawl_targets"),
        read_table(spark, data_dir, "sites"),
    )
    refresh = CatalogRefresh(
        spark, targets, resolve_output_folder(spark, output, "catalog-refresh")
    )
    refresh.catch_up(read_table(spark, data_dir, "captures"))
    return refresh.report.read()
