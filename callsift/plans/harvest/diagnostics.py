"""Diagnostics for incomplete harvests: entry page checks, pagination, journal lists, missing fields and coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.text import is_blank
from callsift.layouts import portal
from callsift.operators.skew import skew_join
from callsift.plans.harvest.job import (
    CALL_FIELDS,
    CALL_KEY,
    HarvestInputs,
    ListingJob,
    get_entry_outcomes,
    union_all,
)
from callsift.plans.harvest.run import JOBS, harvest_calls, read_inputs, read_pages
from callsift.plans.harvest.search import SearchJob
from callsift.plans.harvest.watchlist import WatchlistJob
from callsift.sources.sinks import write_csv
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

# Jobs whose listings are never empty unless the site has changed.
STRICT_JOBS = ("catalog", "library")
TARGETS_SHOWN_IN_ERROR = 100


class EmptyListingError(RuntimeError):
    """Raised when required listings have no cards. `targets` holds all affected targets, read from CSV at `path`."""

    def __init__(self, targets: DataFrame, path: str) -> None:
        sample_ids = [
            row.target_id
            for row in targets.orderBy("target_id").take(TARGETS_SHOWN_IN_ERROR)
        ]
        super().__init__(
            f"{targets.count()} listings have no card. {path} names all their targets, starting {sample_ids}"
        )
        self.targets, self.path = targets, path


def target_outcomes(
    spark: SparkSession, data_dir: str, strict: bool = False, output: str | None = None
) -> DataFrame:
    """Validate each target's entry page against its job's checks and report the first failure.

    With `strict`, empty catalog and library listings are written to `<output>/empty-listings`, and
    `EmptyListingError` is raised if there are any.
    """
    jobs = [job for job in JOBS.values() if issubclass(job, ListingJob)]
    pages = read_pages(spark, data_dir, [job.card_marks() for job in jobs])
    outcomes = get_entry_outcomes(
        read_table(spark, data_dir, "crawl_targets"), pages, jobs
    ).drop("url")
    if strict:
        outcomes = materialize(outcomes)
        empty_listings = outcomes.where(
            F.col("job").isin(*STRICT_JOBS) & (F.col("outcome") != "ok")
        )
        path = resolve_output_folder(spark, output, "empty-listings")
        if not (
            stored := write_csv(empty_listings.orderBy("target_id"), path)
        ).isEmpty():
            raise EmptyListingError(stored, path)
    return outcomes


def search_paging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where and why each search's pagination stops, and how many later result pages are ignored."""
    pages = materialize(read_pages(spark, data_dir, [portal.journal_cards]))
    search_job = SearchJob(
        HarvestInputs(read_table(spark, data_dir, "crawl_targets"), pages)
    )
    is_read = F.coalesce(F.col("page_no") <= F.col("pages_read"), F.lit(False))
    totals = (
        skew_join(search_job.result_pages, search_job.paging_stops, "start_url")
        .groupBy("start_url")
        .agg(
            F.count_if(is_read).cast("int").alias("pages_read"),
            F.sum(F.when(is_read, F.array_size("journal_cards"))).alias("n_cards"),
            F.count_if(~is_read).cast("int").alias("pages_ignored"),
        )
    )
    searches = skew_join(search_job.targets, totals, "start_url").fillna(0)
    stop_pages = searches.withColumn(
        "url", F.concat("start_url", (F.col("pages_read") + 1).cast("string"))
    )
    reason = (
        F.when(F.isnull("has_page"), "not_captured")
        .when(F.col("has_page"), "no_cards")
        .otherwise("no_response")
    )
    return stop_pages.join(pages.select("url", "has_page"), "url", "left").select(
        "target_id",
        "pages_read",
        "n_cards",
        reason.alias("stop_reason"),
        "pages_ignored",
    )


def search_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the journals found by each paginated search, with the URL of each journal's updates page."""
    pages = materialize(
        read_pages(spark, data_dir, [portal.journal_cards, portal.updates_button])
    )
    journals = SearchJob(read_inputs(spark, data_dir, [SearchJob], pages)).journals
    return journals.select(
        "target_id",
        F.col("page_no").cast("int"),
        "card_pos",
        "journal",
        "journal_link",
        "updates_url",
    )


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each journal call was found by searches, watchlists or both."""
    jobs = [SearchJob, WatchlistJob]
    inputs = read_inputs(spark, data_dir, jobs)
    display_fields = F.struct(*CALL_KEY, "journal", "title").alias("shown")
    report_rows = union_all(
        [
            job(inputs)
            .report()
            .select("link", "target_id", display_fields, F.lit(job.name).alias("job"))
            for job in jobs
        ]
    )
    per_target = (
        report_rows.where(F.isnotnull("link"))
        .groupBy("link", "job", "target_id")
        .agg(F.min("shown").alias("shown"), F.count("*").alias("n_rows"))
    )
    is_watchlist = F.col("job") == WatchlistJob.name
    links = per_target.groupBy("link").agg(
        F.min("shown").alias("shown"),
        F.count_if(~is_watchlist).alias("n_searches"),
        F.count_if(is_watchlist).alias("n_watchlists"),
        F.sum(F.when(is_watchlist, F.col("n_rows") - 1).otherwise(0)).alias(
            "n_repeats"
        ),
    )
    found_by = (
        F.when(F.col("n_watchlists") == 0, "search")
        .when(F.col("n_searches") == 0, "watchlist")
        .otherwise("both")
    )
    return links.select(
        "link",
        found_by.alias("found_by"),
        "shown.journal",
        "shown.title",
        "n_searches",
        "n_watchlists",
        "n_repeats",
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null counts, blank counts and the fill rate of each report field, per site and job."""
    count_exprs = (
        make_struct(
            field_name=F.lit(name),
            n_missing=F.count_if(F.isnull(name)),
            n_empty=F.count_if(is_blank(name)),
        )
        for name in CALL_FIELDS
    )
    groups = harvest_calls(spark, data_dir).groupBy("site_id", "job")
    groups = groups.agg(
        F.count("*").alias("n_rows"), F.array(*count_exprs).alias("tallies")
    )
    report_fields = [
        f"{job.name}.{name}" for job in JOBS.values() for name in job.headers
    ]
    fields = groups.select("*", F.inline("tallies")).where(
        F.concat_ws(".", "job", "field_name").isin(report_fields)
    )
    fill_rate = (F.col("n_rows") - F.col("n_missing") - F.col("n_empty")) / F.col(
        "n_rows"
    )
    return fields.select(
        "site_id",
        "job",
        "field_name",
        "n_rows",
        "n_missing",
        "n_empty",
        fill_rate.alias("filled_share"),
    )
