"""Breadth-first crawl of the live sites: each iteration fetches the URLs discovered by the previous one."""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.arrays import make_struct
from callsift.functions.links import (
    prepend_base_url,
    prepend_base_url_unless_https,
    resolved,
)
from callsift.layouts import portal
from callsift.operators.ordering import add_row_numbers
from callsift.operators.pages import with_base_url
from callsift.operators.parse import extract
from callsift.plans.frontier import LINK_EXTRACTORS, get_seed_urls
from callsift.sources import files, web
from callsift.sources.batch_table import BatchTable
from callsift.sources.tables import read_table, table_path
from callsift.sources.watchlists import read_watchlists
from callsift.workspace import (
    materialize,
    materialize_with_count,
    create_scratch_folder,
)


def live_crawl(
    spark: SparkSession,
    data_dir: str,
    output: str,
    list_folder: str | None = None,
    pause: float = web.REQUEST_DELAY_SECONDS,
    timeout: float = web.TIMEOUT_SECONDS,
    lanes_per_site: int = 1,
    get: web.HttpGetter = web.http_get,
) -> DataFrame:
    """Fetch the listing, journal, update and detail pages of all targets from the live sites.

    Each URL is requested once, even if several targets share it. Captures are appended to the `captures` table in
    `output`, which may be the input data directory. Returns only the captures from this crawl.
    """
    archive_path = table_path(output, "captures")
    max_existing_id = 0
    if files.glob_paths(spark, archive_path):
        max_existing_id = (
            read_table(spark, output, "captures").agg(F.max("capture_id")).first()[0]
            or 0
        )

    visits = materialize(
        _deduplicate_visits(_get_seed_visits(spark, data_dir, list_folder))
    )
    n_fetched = 0
    frontier = visits
    links_folder = create_scratch_folder(spark)
    for depth in count():
        urls = frontier.groupBy("url").agg(F.min("site_id").alias("site_id"))
        responses, n_responses = materialize_with_count(
            web.fetch(urls, get, pause, timeout, lanes_per_site)
        )
        _responses_to_captures(responses, max_existing_id + n_fetched).write.parquet(
            archive_path, mode="append"
        )
        n_fetched += n_responses

        links = extract(responses.select("url", "html"), *LINK_EXTRACTORS)
        visited_pages = BatchTable(spark, links_folder, links.schema)
        visited_pages.commit(depth, links)
        next_visits = visits.join(visited_pages.read(), "url").withColumn(
            "visit", F.explode(_get_next_visits())
        )
        visits, n_visits = materialize_with_count(_deduplicate_visits(next_visits))
        if not n_visits:
            return read_table(spark, output, "captures").where(
                F.col("capture_id") > max_existing_id
            )
        frontier = visits.join(visited_pages.read(), "url", "left_anti")


def _responses_to_captures(responses: DataFrame, last_id: int) -> DataFrame:
    numbered = add_row_numbers(responses, [], ["fetched_at", "url"], "place")
    return numbered.select(
        (F.col("place") + last_id).alias("capture_id"), *responses.columns
    )


def _build_visit(
    role: Column | str,
    url: Column,
    start_url: Column | None = None,
    page_no: Column | None = None,
) -> Column:
    """Build a struct of a URL and its role in a harvest. Only search result pages need `start_url` and `page_no`."""
    pagination = {
        "start_url": F.lit(start_url).cast("string"),
        "page_no": F.lit(page_no).cast("long"),
    }
    return make_struct(role=F.lit(role), url=url, **pagination)


def _deduplicate_visits(df: DataFrame) -> DataFrame:
    return df.select("site_id", "base", "visit.*").dropna(subset="url").distinct()


def _get_seed_visits(
    spark: SparkSession, data_dir: str, list_folder: str | None
) -> DataFrame:
    targets = with_base_url(
        read_table(spark, data_dir, "crawl_targets"),
        read_table(spark, data_dir, "sites"),
    )
    seed_urls = get_seed_urls(targets, read_watchlists(spark, data_dir, list_folder))
    visit = _build_visit(F.col("job"), F.col("url"), F.col("start_url"), F.lit(1))
    return seed_urls.join(targets, ["target_id", "site_id"]).withColumn("visit", visit)


def _get_next_visits() -> Column:
    """Return the array of visits to follow from a page, based on the row's `role`."""

    def build_journal_visit(card: Column) -> Column:
        return _build_visit(
            "journal", prepend_base_url_unless_https("base", card["href"])
        )

    def build_detail_visit(card: Column) -> Column:
        return _build_visit("detail", prepend_base_url("base", card["href"]))

    role = F.col("role")
    next_page_no = F.col("page_no") + 1
    next_page = _build_visit(
        "search",
        F.concat("start_url", next_page_no.cast("string")),
        F.col("start_url"),
        next_page_no,
    )
    search_result_visits = F.array_append(
        F.transform("journal_cards", build_journal_visit), next_page
    )
    return (
        F.when((role == "search") & (F.size("journal_cards") > 0), search_result_visits)
        .when(
            role == "journal",
            F.array(
                _build_visit(
                    "updates", resolved(F.col("url"), F.col("updates_button.href"))
                )
            ),
        )
        .when(
            role == "updates",
            F.transform(portal.filter_calls(F.col("update_cards")), build_detail_visit),
        )
        .when(role == "catalog", F.transform("catalog_cards", build_detail_visit))
    )
