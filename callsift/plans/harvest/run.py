"""Harvest entry point: runs any or all of the six jobs in one pass over the archive and writes one typed table."""

from collections.abc import Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callsift.functions.paragraphs import SUMMARY_LENGTH, coalesce_summaries
from callsift.layouts import catalog, portal
from callsift.operators.pages import get_latest_captures, with_base_url
from callsift.operators.parse import Extractor
from callsift.plans.harvest.board import BoardJob
from callsift.plans.harvest.call_tests import KeywordMatcher, KeywordSetMatcher
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.homepage import HomepageJob
from callsift.plans.harvest.job import (
    CALL_FIELDS,
    CALL_KEY,
    HarvestInputs,
    HarvestJob,
    union_all,
)
from callsift.plans.harvest.library import LibraryJob
from callsift.plans.harvest.search import SearchJob
from callsift.plans.harvest.watchlist import WatchlistJob
from callsift.sources.sinks import write_csv
from callsift.sources.tables import check_table, read_table
from callsift.sources.watchlists import read_watchlists
from callsift.workspace import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_scratch_folder,
)

JOBS = {
    job.name: job
    for job in (SearchJob, WatchlistJob, CatalogJob, BoardJob, LibraryJob, HomepageJob)
}
SUMMARY_EXTRACTORS = (portal.portal_summary, catalog.catalog_summary)

CALL_SCHEMA = """
    target_id BIGINT, pos INT, site_id BIGINT, job STRING, journal STRING, journal_link STRING, kind STRING,
    title STRING, link STRING, deadline STRING, deadline_status STRING, summary STRING, summary_status STRING,
    details STRING"""


def get_jobs_by_name(names: Iterable[str] | None) -> list[type[HarvestJob]]:
    """Return the job classes with the given names, or all of them if `names` is None."""
    names = list(JOBS if names is None else dict.fromkeys(names))
    if not names or not JOBS.keys() >= set(names):
        raise ValueError(
            f"Cannot run the jobs {names}; choose one or more of {list(JOBS)}"
        )
    return [JOBS[name] for name in names]


def read_pages(
    spark: SparkSession, data_dir: str, extractors: Iterable[Extractor]
) -> DataFrame:
    return get_latest_captures(
        read_table(spark, data_dir, "captures"), *dict.fromkeys(extractors)
    )


def get_extractors(
    jobs: Iterable[type[HarvestJob]], summary_budget: int = SUMMARY_LENGTH
) -> list[Extractor]:
    if summary_budget < 1:
        raise ValueError(
            f"The summary budget must be at least one character, not {summary_budget}"
        )
    to_override = SUMMARY_EXTRACTORS if summary_budget != SUMMARY_LENGTH else ()
    defaults = (extractor for job in jobs for extractor in job.extractors)
    return [
        ext.with_options(budget=summary_budget) if ext in to_override else ext
        for ext in defaults
    ]


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    jobs: Sequence[type[HarvestJob]],
    pages: DataFrame | None = None,
    list_folder: str | None = None,
    keywords: Sequence[str] = portal.CALL_KEYWORDS,
    summary_budget: int = SUMMARY_LENGTH,
) -> HarvestInputs:
    """Read the jobs' input tables. Unless `pages` is provided, the archive is parsed here, once for all jobs."""
    tables = {table for job in jobs for table in job.tables}
    targets = read_table(spark, data_dir, "crawl_targets").select(
        "target_id", "site_id", "job", "start_url"
    )
    if pages is None:
        pages = materialize(
            read_pages(spark, data_dir, get_extractors(jobs, summary_budget))
        )
    return HarvestInputs(
        targets=(
            with_base_url(targets, read_table(spark, data_dir, "sites"))
            if "sites" in tables
            else targets
        ),
        pages=pages,
        watchlists=(
            read_watchlists(spark, data_dir, list_folder)
            if "watchlists" in tables
            else None
        ),
        call_test=KeywordMatcher(keywords),
    )


def to_typed_calls(job: HarvestJob) -> DataFrame:
    """Conform a job's calls to the shared schema, using nulls and status columns instead of placeholders."""
    existing_cols = job.calls.columns

    def build_status(field: str, flag_col: str, flag_status: str) -> Column:
        status = F.when(F.isnotnull(field), "found")
        return (
            status.when(F.col(flag_col), flag_status)
            if flag_col in existing_cols
            else status
        ).otherwise("missing")

    missing_cols = dict.fromkeys(
        (name for name in CALL_FIELDS if name not in existing_cols),
        F.lit(None).cast("string"),
    )
    status_cols = {
        "job": F.lit(job.name),
        "deadline_status": build_status("deadline", "has_teaser", "not_in_card"),
        "summary_status": build_status("summary", "lacks_detail_page", "no_page"),
    }
    return (
        job.calls.withColumns(missing_cols)
        .withColumns(status_cols)
        .select(StructType.fromDDL(CALL_SCHEMA).names)
    )


def _write_calls(
    spark: SparkSession,
    inputs: HarvestInputs,
    jobs: Sequence[type[HarvestJob]],
    folder: str,
) -> DataFrame:
    """Run the jobs concurrently, writing each to its own table partition."""

    def write_partition(job: type[HarvestJob]) -> None:
        to_typed_calls(job(inputs)).drop("job").write.parquet(
            f"{folder}/job={job.name}", mode="overwrite"
        )

    run_concurrently(spark, *(partial(write_partition, job) for job in jobs))
    return (
        spark.read.schema(CALL_SCHEMA)
        .parquet(folder)
        .select(StructType.fromDDL(CALL_SCHEMA).names)
    )


def harvest_calls(
    spark: SparkSession, data_dir: str, summaries: bool = True
) -> DataFrame:
    """Return the typed calls of all jobs for downstream processing, without publishing them.

    Summaries are the most expensive field to extract. Disabling them skips parsing catalog detail pages entirely.
    """
    jobs = list(JOBS.values())
    skipped = () if summaries else SUMMARY_EXTRACTORS
    pages = materialize(
        read_pages(
            spark, data_dir, (ext for ext in get_extractors(jobs) if ext not in skipped)
        )
    )
    pages = pages.withColumns({ext.name: coalesce_summaries() for ext in skipped})
    calls = _write_calls(
        spark,
        read_inputs(spark, data_dir, jobs, pages),
        jobs,
        create_scratch_folder(spark),
    )
    return calls if summaries else calls.drop("summary", "summary_status")


def all_calls(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    jobs: Sequence[str] | None = None,
    keywords: Sequence[str] = portal.CALL_KEYWORDS,
    summary_budget: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Run any or all of the six harvest jobs, write one typed table partitioned by job, and return it.

    A journal update is a call if its title contains one of `keywords`. Summaries are limited to `summary_budget`
    characters. Only the selected jobs' partitions are overwritten. Unknown job names and input tables with missing
    columns or incorrect column types are rejected before anything is written.
    """
    job_types = get_jobs_by_name(jobs)
    tables = sorted({table for job in job_types for table in job.tables})
    run_concurrently(
        spark, *(partial(check_table, spark, data_dir, table) for table in tables)
    )
    inputs = read_inputs(
        spark, data_dir, job_types, keywords=keywords, summary_budget=summary_budget
    )
    return _write_calls(
        spark, inputs, job_types, resolve_output_folder(spark, output, "calls")
    )


def custom_harvest(
    spark: SparkSession, data_dir: str, summary_budget: int = 200
) -> DataFrame:
    """Harvest searches and watchlists once per saved keyword set, and catalogs once, all with short summaries.

    Each keyword set produces the standard report rows, with its terms determining which updates are calls. Catalogs
    are not filtered by keyword, so their `set_id` is null. The archive is parsed once for all sets.
    """
    jobs = [SearchJob, WatchlistJob, CatalogJob]
    inputs = read_inputs(spark, data_dir, jobs, summary_budget=summary_budget)
    inputs = replace(
        inputs, call_test=KeywordSetMatcher(read_table(spark, data_dir, "keyword_sets"))
    )
    columns = [
        "set_id",
        *CALL_KEY,
        "job",
        "journal",
        "title",
        "link",
        "deadline",
        "summary",
    ]

    def build_report(job: type[HarvestJob]) -> DataFrame:
        report = job(inputs).report().withColumn("job", F.lit(job.name))
        return report.select(
            *(
                name if name in report.columns else F.lit(None).alias(name)
                for name in columns
            )
        )

    return union_all(
        run_concurrently(spark, *(partial(build_report, job) for job in jobs))
    )


def harvest_issues(
    spark: SparkSession, data_dir: str, jobs: Sequence[str] | None = None
) -> DataFrame:
    """List every skipped or malformed target, journal and card in the selected jobs, with the reason.

    `url` is the page containing the card and `card_pos` is its position on that page. For a watchlist entry, they
    are the entry's URL and line number.
    """
    job_types = get_jobs_by_name(jobs)
    inputs = read_inputs(spark, data_dir, job_types)
    job_instances = [job(inputs) for job in job_types]
    for job in job_instances:
        job.store_shared_steps()
    return union_all([job.issues() for job in job_instances])


def export_csv(calls: DataFrame, path: str) -> DataFrame:
    """Write typed calls as CSV in report order, partitioned by site and job, and return the written rows."""
    partition_cols = ["site_id", "job"]
    return write_csv(
        calls.select(*CALL_KEY, *partition_cols, *CALL_FIELDS).orderBy(
            *partition_cols, *CALL_KEY
        ),
        path,
        partition_cols,
    )


def report_csv_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the full harvest as partitioned, spreadsheet-compatible CSV and read it back losslessly."""
    return export_csv(
        harvest_calls(spark, data_dir), resolve_output_folder(spark, output, "export")
    )
