"""Build the crawl frontier: the URLs to fetch next."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.links import prepend_base_url
from callsift.layouts import catalog, portal
from callsift.operators.ordering import add_row_numbers
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.job import HarvestInputs, entry_url, union_all
from callsift.plans.harvest.run import JOBS, read_inputs, read_pages
from callsift.plans.harvest.search import SearchJob
from callsift.sources.sinks import write_table
from callsift.sources.watchlists import extract_watchlist_urls
from callsift.sources.web import REQUEST_DELAY_SECONDS
from callsift.workspace import materialize, resolve_output_folder

DEFAULT_FRESHNESS_CUTOFF = date(2025, 6, 1)
# Extractors needed to discover the links that the harvest jobs follow.
LINK_EXTRACTORS = (
    portal.journal_cards,
    portal.updates_button,
    portal.update_cards,
    catalog.catalog_cards.read_by(
        lambda page: F.transform(
            catalog.catalog_hrefs.read(page), lambda href: make_struct(href=href)
        )
    ),
)
FETCH_REASONS = ["new", "retry", "stale"]


def _select_target_urls(df: DataFrame, url: Column) -> DataFrame:
    return df.select("target_id", "site_id", url.alias("url")).where(F.isnotnull("url"))


def get_seed_urls(targets: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Return `target_id`, `site_id` and `url` for each target's seed URLs."""
    is_watchlist = F.col("job") == "watchlist"
    watchlist_urls = extract_watchlist_urls(watchlists).join(
        targets.where(is_watchlist), "target_id"
    )
    return _select_target_urls(targets.where(~is_watchlist), entry_url()).unionByName(
        _select_target_urls(watchlist_urls, F.col("url"))
    )


def get_required_urls(inputs: HarvestInputs) -> DataFrame:
    """Return the seed URLs and every URL that the harvest jobs reach from them through the given pages."""
    search_job = SearchJob(inputs)
    link = prepend_base_url("base", "href")
    return union_all(
        [
            get_seed_urls(inputs.targets, inputs.watchlists),
            _select_target_urls(
                search_job.journals, F.explode(F.array("journal_link", "updates_url"))
            ),
            _select_target_urls(search_job.call_cards, link),
            _select_target_urls(CatalogJob(inputs).entry_cards, link),
        ]
    )


def fetch_frontier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    fresh_from: date = DEFAULT_FRESHNESS_CUTOFF,
) -> DataFrame:
    """Write a per-site fetch queue of required URLs whose captures are missing, failed or stale.

    Within each reason, URLs needed by more targets come first. `wait_seconds` rate-limits requests to each site.
    """
    pages = materialize(read_pages(spark, data_dir, LINK_EXTRACTORS))
    required_urls = (
        get_required_urls(read_inputs(spark, data_dir, list(JOBS.values()), pages))
        .groupBy("url")
        .agg(
            F.min("site_id").alias("site_id"),
            F.count_distinct("target_id").alias("n_targets"),
        )
    )
    priority = (
        F.when(F.isnull("is_ok"), 0)
        .when(~F.col("is_ok"), 1)
        .when(F.to_date("fetched_at") < F.lit(fresh_from), 2)
    )
    candidates = required_urls.join(pages.drop("site_id"), "url", "left").select(
        "url",
        "site_id",
        "n_targets",
        priority.alias("urgency"),
        (-F.col("n_targets")).alias("demand"),
    )
    sort_cols = ["urgency", "demand", "url"]
    queue = add_row_numbers(
        candidates.where(F.isnotnull("urgency")),
        ["site_id"],
        sort_cols,
        "place",
        few_groups=True,
    ).select(
        "url",
        "site_id",
        F.get(F.lit(FETCH_REASONS), "urgency").alias("reason"),
        "n_targets",
        ((F.col("place") - 1) * REQUEST_DELAY_SECONDS).alias("wait_seconds"),
    )
    return write_table(
        queue.orderBy("site_id", "wait_seconds"),
        resolve_output_folder(spark, output, "frontier"),
        ["site_id"],
    )
