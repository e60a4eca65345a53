"""Incrementally maintained views of listings: current items, deadline changes and card-to-detail-page matches.

A late capture can revise earlier results, which Spark's built-in stateful joins and windows only support with bounded
lateness. These jobs therefore persist the extracted data. Each batch reads only the history it can affect and
recomputes only the affected keys.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.functions.times import minutes_interval
from callsift.layouts import board, catalog, library
from callsift.operators.ordering import WindowScan, keep_last, apply_window_scans
from callsift.operators.pages import (
    CAPTURE_ORDER,
    is_ok,
    extract_from_captures,
    with_base_url,
)
from callsift.operators.parse import extract, unnest, build_html_prefilter
from callsift.operators.skew import skew_join
from callsift.plans.history import get_due_date_observations
from callsift.sources import files
from callsift.sources.batch_table import BatchTable, KeyedTable, PartitionedLog
from callsift.sources.tables import read_table
from callsift.streaming.job import UpsertJob

JOIN_WINDOW_MINUTES = 60
BUCKETS_PER_CORE = 4


class CurrentListings(UpsertJob):
    """Track the items in each library listing's latest non-empty capture. A failed fetch never empties a listing."""

    name = "current-listings"
    schema = """
        url STRING, fetched_at TIMESTAMP_NTZ, capture_id BIGINT,
        library_items ARRAY<STRUCT<title: STRING, href: STRING, details: STRING>>"""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        # Each listing is stored as one row, so a newer capture replaces all its items and an older one has no effect.
        self._listings = BatchTable(
            spark, f"{folder}/result", self.schema, self._latest
        )

    @staticmethod
    def _latest(listings: DataFrame) -> DataFrame:
        return keep_last(listings, ["url"], CAPTURE_ORDER)

    def changes(self, captures: DataFrame) -> DataFrame:
        return extract_from_captures(
            captures, library.library_items, "url", *CAPTURE_ORDER
        )

    def apply(self, listings: DataFrame, batch_id: int) -> None:
        self._listings.commit(
            batch_id, self._latest(listings.where(F.array_size("library_items") > 0))
        )

    def result(self) -> DataFrame:
        items = unnest(self._listings.read(), "library_items", "pos")
        return items.select("url", "pos", "capture_id", "title", "href", "details")


class DeadlineChanges(UpsertJob):
    """Detect every change to a board post's due date, ignoring rewordings of the same date.

    Observations are bucketed by board URL. The bucket count is fixed at the first start, based on the cluster size.
    """

    name = "deadline-changes"
    observation_schema = "url STRING, link STRING, fetched_at TIMESTAMP_NTZ, capture_id BIGINT, due_date DATE"
    schema = """
        capture_id BIGINT, link STRING, url STRING, changed_at TIMESTAMP_NTZ, old_due DATE, new_due DATE,
        direction STRING"""
    post = ["url", "link"]

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        prefix = f"{folder}/observations-in-"
        existing_bucket_counts = (
            int(path.rpartition("-")[2])
            for path in files.glob_paths(spark, f"{prefix}*")
        )
        n_buckets = next(
            existing_bucket_counts,
            BUCKETS_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        bucket = F.pmod(F.xxhash64("url"), n_buckets)
        self._observations = PartitionedLog(
            spark, f"{prefix}{n_buckets}", self.observation_schema, bucket
        )
        self._changes = KeyedTable(spark, f"{folder}/result", self.schema, self.post)

    def changes(self, captures: DataFrame) -> DataFrame:
        return extract_from_captures(
            captures.where(is_ok()), board.post_deadlines, "url", *CAPTURE_ORDER
        )

    def apply(self, boards: DataFrame, batch_id: int) -> None:
        posts = unnest(boards, "post_deadlines", "card_pos")
        appended, buckets = self._observations.append(get_due_date_observations(posts))
        affected = skew_join(
            self._observations.read(buckets),
            appended.select(self.post).distinct(),
            self.post,
            "left_semi",
        )
        old_due = F.col("old_due")
        new_due = F.col("due_date")
        lagged = apply_window_scans(
            affected.distinct(),
            self.post,
            CAPTURE_ORDER,
            WindowScan(previous={"old_due": new_due}),
        )
        changes = lagged.where(new_due != old_due).withColumn(
            "direction", F.when(new_due > old_due, "extended").otherwise("shortened")
        )
        self._changes.replace(
            batch_id,
            changes.withColumnsRenamed(
                {"fetched_at": "changed_at", "due_date": "new_due"}
            ),
        )

    def result(self) -> DataFrame:
        return self._changes.read()


class CardDetails(UpsertJob):
    """Left-join each catalog card to the first successful capture of its link within an hour after the listing.

    Events are partitioned by fetch date, and each batch reads only its own dates and the adjacent ones.
    """

    name = "card-details"
    event_schema = "link STRING, fetched_at TIMESTAMP_NTZ, is_detail BOOLEAN, capture_id BIGINT, summary STRING"
    schema = """
        capture_id BIGINT, link STRING,
        partner STRUCT<fetched_at: TIMESTAMP_NTZ, capture_id: BIGINT, summary: STRING>"""

    def __init__(self, spark: SparkSession, data_dir: str, folder: str) -> None:
        super().__init__(spark, data_dir, folder)
        day = F.unix_date(F.to_date("fetched_at"))
        self._events = PartitionedLog(spark, f"{folder}/events", self.event_schema, day)
        self._pairs = BatchTable(
            spark, f"{folder}/result", self.schema, self._earliest_partners
        )

    @staticmethod
    def _earliest_partners(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("capture_id", "link").agg(
            F.min("partner").alias("partner")
        )

    def changes(self, captures: DataFrame) -> DataFrame:
        def build_event(link: Column, summary: Column) -> Column:
            return F.struct(
                link.alias("link"),
                F.isnotnull(summary).alias("is_detail"),
                summary.alias("summary"),
            )

        # Any successful capture may be a card's detail page, but only catalog captures need parsing.
        extractors = catalog.catalog_hrefs, catalog.catalog_summary
        html = F.when(build_html_prefilter(extractors), F.col("html")).alias("html")
        pages = extract(
            captures.where(is_ok()).select("url", "site_id", *CAPTURE_ORDER, html),
            *extractors,
        )
        pages = with_base_url(pages, read_table(self.spark, self.data_dir, "sites"))
        summary = catalog.format_summary(
            F.col("catalog_summary.summary"), F.col("catalog_summary.origin")
        )
        cards = F.transform(
            F.array_compact("catalog_hrefs"),
            lambda href: build_event(
                prepend_base_url("base", href), F.lit(None).cast("string")
            ),
        )
        return pages.select(
            *CAPTURE_ORDER,
            F.inline(F.array_append(cards, build_event(F.col("url"), summary))),
        )

    def apply(self, events: DataFrame, batch_id: int) -> None:
        fetched_at = F.col("fetched_at")
        tolerance = minutes_interval(JOIN_WINDOW_MINUTES)
        appended, days = self._events.append(events)
        history = self._events.read(
            {day + offset for day in days for offset in (-1, 0, 1)}
        )
        bounds = appended.groupBy("link").agg(
            (F.min(fetched_at) - tolerance).alias("start"),
            (F.max(fetched_at) + tolerance).alias("end"),
        )
        affected = (
            skew_join(history, bounds, "link", "inner")
            .where(fetched_at.between(F.col("start"), F.col("end")))
            .distinct()
        )
        # A forward as-of lookup finds each card's detail page without joining every card to every detail of a hot link.
        detail = F.when(F.col("is_detail"), F.struct(*CAPTURE_ORDER, "summary"))
        order_by = ["fetched_at", "is_detail", "capture_id"]
        cards = apply_window_scans(
            affected, ["link"], order_by, WindowScan(following={"next": detail})
        ).where(~F.col("is_detail"))
        matched_detail = F.when(
            F.col("next.fetched_at") <= fetched_at + tolerance, F.col("next")
        )
        self._pairs.commit(batch_id, cards.withColumn("partner", matched_detail))

    def result(self) -> DataFrame:
        detail_id = F.col("partner.capture_id").alias("detail_capture_id")
        return self._pairs.read().select(
            "capture_id", "link", detail_id, "partner.summary"
        )


def stream_current_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and maintain a table of each library listing's current items."""
    return CurrentListings.replay(spark, data_dir, output)


def stream_deadline_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and detect extended or shortened board deadlines, even in out-of-order data."""
    return DeadlineChanges.replay(spark, data_dir, output)


def stream_card_details(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Replay the archive as a stream and join catalog cards to the detail pages fetched shortly after them."""
    return CardDetails.replay(spark, data_dir, output)
