"""Change history of pages, deadlines and catalog entries, built from all captures rather than only the latest."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.deadlines import due_date
from callsift.layouts import catalog, generic, portal
from callsift.operators.membership import apply_bloom_prefilter
from callsift.operators.ordering import (
    WindowScan,
    keep_first,
    add_run_numbers,
    apply_window_scans,
)
from callsift.operators.pages import CAPTURE_ORDER, is_ok, extract_from_captures
from callsift.operators.parse import unnest
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize_with_count, resolve_output_folder


def versions(observations: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build an SCD Type 2 history by collapsing consecutive observations (in capture order) with equal `value_col`."""
    runs = add_run_numbers(
        observations,
        keys,
        CAPTURE_ORDER,
        value_col,
        following={"next_at": F.col("fetched_at")},
    )
    sort_key = F.struct(*CAPTURE_ORDER)
    return runs.groupBy(*keys, F.col("run_no").cast("int").alias("version_no")).agg(
        F.min_by("capture_id", sort_key).alias("capture_id"),
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_at", sort_key).alias("valid_to"),
        F.count("*").alias("n_captures"),
        F.any_value(value_col).alias(value_col),
        F.min_by("value_before", sort_key).alias("replaces"),
    )


def get_due_date_observations(posts: DataFrame) -> DataFrame:
    """Return the first post per board capture and link, considering only posts with both a link and a `due_date`."""
    dated = posts.where(F.isnotnull("link")).withColumn(
        "due_date", due_date(F.col("deadline"))
    )
    return keep_first(
        dated.where(F.isnotnull("due_date")),
        ["url", "link", *CAPTURE_ORDER],
        ["card_pos"],
    )


def page_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact each URL's successful captures into versions, and store one HTML body per version.

    Only the page text is compared, using its SHA-256 hash, so the history is computed on narrow rows. Captures that
    do not start a new version are filtered out at the scan.
    """
    captures = read_table(spark, data_dir, "captures").where(is_ok())
    digest = F.struct(
        F.unhex(F.sha2("content", 256)).alias("sha"),
        F.length("content").alias("content_chars"),
    )
    contents = extract_from_captures(
        captures, generic.content, "url", *CAPTURE_ORDER
    ).withColumn("content", digest)
    runs = versions(contents.distinct(), ["url"], "content")
    history, n_versions = materialize_with_count(
        runs.select("*", "content.content_chars").drop("content", "replaces")
    )
    bodies = apply_bloom_prefilter(
        captures.select("capture_id", "html"), history, "capture_id", n_versions
    )
    bodies = bodies.dropDuplicates(["capture_id"])
    written = write_table(
        history.join(bodies, "capture_id"),
        resolve_output_folder(spark, output, "page-versions"),
    )
    return written.select(history.columns)


def deadline_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deadline history of every journal update. `shift_days` is the change from the previous due date."""
    captures = read_table(spark, data_dir, "captures").where(is_ok())
    cards = unnest(
        extract_from_captures(captures, portal.update_cards, "url", *CAPTURE_ORDER),
        "update_cards",
        "card_pos",
    )
    cards = cards.where(F.isnotnull("href")).withColumn(
        "deadline", portal.card_deadline(F.col("teaser"))
    )
    update_keys = ["url", "href"]
    observations = keep_first(
        cards, [*update_keys, *CAPTURE_ORDER], ["card_pos"]
    ).select(*update_keys, *CAPTURE_ORDER, "deadline")
    history = versions(observations, update_keys, "deadline")
    shift_days = F.date_diff(
        due_date(F.col("deadline")), due_date(F.col("replaces"))
    ).alias("shift_days")
    history = history.select(
        *update_keys, "version_no", "deadline", "valid_from", "valid_to", shift_days
    )
    return write_table(
        history, resolve_output_folder(spark, output, "deadline-history")
    )


def call_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which each call was listed in a catalog, ignoring captures that failed or have no cards."""
    captures = read_table(spark, data_dir, "captures").where(is_ok())
    listings = extract_from_captures(
        captures, catalog.catalog_hrefs, "url", *CAPTURE_ORDER
    )
    listings = listings.where(F.array_size("catalog_hrefs") > 0).distinct()
    visit_scan = WindowScan(
        running_sums={"visit": F.lit(1)}, following={"next_at": F.col("fetched_at")}
    )
    observations = (
        apply_window_scans(listings, ["url"], CAPTURE_ORDER, visit_scan)
        .withColumn(
            "href", F.explode(F.array_distinct(F.array_compact("catalog_hrefs")))
        )
        .drop("catalog_hrefs")
    )
    runs = add_run_numbers(
        observations,
        ["url", "href"],
        ["visit"],
        "visit",
        lambda prev, curr: curr == prev + 1,
    )
    return runs.groupBy(
        "url", "href", F.col("run_no").cast("int").alias("spell_no")
    ).agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.max_by("next_at", "visit").alias("gone_at"),
        F.count("*").alias("n_captures"),
    )
