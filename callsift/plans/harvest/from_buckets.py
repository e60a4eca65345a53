"""Harvest from the bucketed page store, following each target's links to read only the required pages."""

from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.operators.paging import parse_page_numbers
from callsift.plans.archive import iter_monthly_batches
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.job import HarvestInputs, union_all
from callsift.plans.harvest.run import get_extractors, read_inputs, to_typed_calls
from callsift.plans.harvest.search import SearchJob
from callsift.sources import files
from callsift.sources.page_buckets import PageBuckets
from callsift.sources.tables import read_table, table_path
from callsift.workspace import materialize, resolve_output_folder

ARCHIVE_BYTES_PER_BUCKET = 1 << 30
MAX_BUCKETS = 100_000
LINKED_JOBS = (SearchJob, CatalogJob)


def stored_page_harvest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    target_ids: Sequence[int] | None = None,
) -> DataFrame:
    """Harvest searches and catalogs from the current pages bucketed by URL, optionally filtered to `target_ids`.

    The rows match those of `all_calls`. Buckets are written to `<output>/page-buckets`, unless `store` points to
    buckets from an earlier run. After bucketing, no HTML is shuffled and only pages reached by the targets are parsed.
    """
    if store:
        buckets = PageBuckets(spark, files.qualify_path(spark, store))
    else:
        buckets = _write_page_buckets(
            read_table(spark, data_dir, "captures"), data_dir, output
        )
    inputs = read_inputs(spark, data_dir, LINKED_JOBS, pages=buckets.captures)
    if target_ids is not None:
        inputs = replace(
            inputs,
            targets=inputs.targets.where(F.col("target_id").isin(list(target_ids))),
        )
    extractors = get_extractors(LINKED_JOBS)
    inputs = replace(
        inputs,
        pages=materialize(buckets.follow(_listings(inputs, buckets), *extractors)),
    )
    for hop in _HOPS:
        new_urls = (
            hop(inputs).toDF("url").distinct().join(inputs.pages, "url", "left_anti")
        )
        inputs = replace(
            inputs,
            pages=inputs.pages.union(
                materialize(buckets.follow(new_urls, *extractors))
            ),
        )
    return union_all([to_typed_calls(job(inputs)) for job in LINKED_JOBS])


def page_bucket_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    store: str | None = None,
    compact_into: str | None = None,
) -> DataFrame:
    """Upsert captures into the page buckets in monthly batches and return the current page for each URL.

    Only pages newer than the stored version are written, so outdated and duplicate captures have no effect. Updates
    the buckets in `store`, or creates new ones in `<output>/page-buckets`. If `compact_into` is set, a compacted copy
    without superseded pages is written to that new folder.
    """
    captures = read_table(spark, data_dir, "captures")
    batches = [batch.captures for batch in iter_monthly_batches(captures)] or [captures]
    buckets = (
        PageBuckets(spark, files.qualify_path(spark, store))
        if store
        else _write_page_buckets(batches.pop(0), data_dir, output)
    )
    for batch_captures in batches:
        buckets = buckets.update(batch_captures)
    if compact_into:
        buckets = buckets.compact(files.qualify_path(spark, compact_into))
    return buckets.captures.select(
        "url", "capture_id", "fetched_at", "status", F.md5("html").alias("html_md5")
    )


def _write_page_buckets(
    captures: DataFrame, data_dir: str, output: str | None
) -> PageBuckets:
    """Write the captures to a new store, with the bucket count sized for the whole archive."""
    spark = captures.sparkSession
    required_buckets = (
        files.get_total_bytes(spark, table_path(data_dir, "captures"))
        // ARCHIVE_BYTES_PER_BUCKET
    )
    n_buckets = min(
        max(required_buckets, spark.sparkContext.defaultParallelism), MAX_BUCKETS
    )
    folder = files.qualify_path(
        spark, resolve_output_folder(spark, output, "page-buckets")
    )
    return PageBuckets.write(captures, folder, n_buckets)


def _listings(inputs: HarvestInputs, buckets: PageBuckets) -> DataFrame:
    """Return the URLs of catalog start pages and paginated search results, without reading any HTML."""
    paginated_urls = parse_page_numbers(buckets.captures.select("url"))
    result_pages = paginated_urls.join(
        SearchJob(inputs).targets, "start_url", "left_semi"
    )
    return result_pages.select("url").union(
        CatalogJob(inputs).targets.select("start_url")
    )


def _get_detail_links(inputs: HarvestInputs) -> DataFrame:
    link = prepend_base_url("base", "href")
    return (
        SearchJob(inputs)
        .call_cards.select(link)
        .union(CatalogJob(inputs).entry_cards.select(link))
    )


# Each hop uses the pages loaded so far to find the URLs at the next crawl depth.
_HOPS: tuple[Callable[[HarvestInputs], DataFrame], ...] = (
    lambda inputs: SearchJob(inputs).journals.select("journal_link"),
    lambda inputs: SearchJob(inputs).journals.select("updates_url"),
    _get_detail_links,
)
