"""Export each target's report as a separate CSV or Excel file."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.paragraphs import SUMMARY_LENGTH
from callsift.layouts.portal import CALL_KEYWORDS
from callsift.plans.harvest.board import BoardJob
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.job import HarvestJob, union_all
from callsift.plans.harvest.library import LibraryJob
from callsift.plans.harvest.run import read_inputs
from callsift.plans.harvest.search import SearchJob
from callsift.plans.harvest.watchlist import WatchlistJob
from callsift.sources.sinks import write_csv_per_key
from callsift.sources.workbooks import read_workbooks, write_workbooks
from callsift.workspace import run_concurrently, resolve_output_folder

# HomepageJob is excluded because its reports are delivered as text records.
FILE_EXPORT_JOBS = (SearchJob, WatchlistJob, CatalogJob, BoardJob, LibraryJob)
MAX_REPORT_COLUMNS = max(len(job.headers) for job in FILE_EXPORT_JOBS)


def target_report_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keywords: Sequence[str] = CALL_KEYWORDS,
    summary_budget: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Write one CSV per target, with exactly its job's headers and columns, and return the file contents.

    A job that completes with no results writes a header-only file. No file is written for a board whose page failed,
    or for a catalog or library with no cards. Each run overwrites all files in `<output>/target-reports`.
    """
    headers, rows = _build_reports(spark, data_dir, keywords, summary_budget)
    folder = resolve_output_folder(spark, output, "target-reports")
    return write_csv_per_key(
        headers.union(rows), folder, "target_id", MAX_REPORT_COLUMNS
    )


def report_workbooks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    keywords: Sequence[str] = CALL_KEYWORDS,
    summary_budget: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Write each target's report as an .xlsx workbook, then read back and return the sheet rows.

    The reports match those of `target_report_files`. All values are strings, truncated to 32,767 characters, and rows
    beyond a sheet's limit overflow to the next sheet. `<output>/workbooks/target-<id>.xlsx` is overwritten only after
    all workbooks are complete. A target with no report in this run keeps its previous workbook, which is excluded
    from the returned rows.
    """
    workbook_name = F.concat(F.lit("target-"), "target_id")
    headers, rows = (
        df.withColumn("workbook", workbook_name)
        for df in _build_reports(spark, data_dir, keywords, summary_budget)
    )
    folder = resolve_output_folder(spark, output, "workbooks")
    write_workbooks(headers.union(rows), folder)
    written = read_workbooks(spark, folder).join(
        headers.select("workbook", "target_id"), "workbook"
    )
    cells = (
        F.get("cells", index).alias(f"cell_{index + 1}")
        for index in range(MAX_REPORT_COLUMNS)
    )
    return written.select("target_id", "sheet_name", "row_no", *cells)


def _build_reports(
    spark: SparkSession, data_dir: str, keywords: Sequence[str], summary_budget: int
) -> list[DataFrame]:
    """Return the header rows and data rows of all reports, each with columns `target_id`, `record_no` and `cells`."""
    inputs = read_inputs(
        spark,
        data_dir,
        FILE_EXPORT_JOBS,
        keywords=keywords,
        summary_budget=summary_budget,
    )
    job_records = run_concurrently(
        spark,
        *(partial(_build_report_records, job(inputs)) for job in FILE_EXPORT_JOBS),
    )
    return [
        union_all([df.toDF("target_id", "record_no", "cells") for df in dfs])
        for dfs in zip(*job_records)
    ]


def _build_report_records(job: HarvestJob) -> tuple[DataFrame, DataFrame]:
    headers = _get_finished_targets(job).select(
        "target_id", F.lit(0), F.lit(list(job.headers.values()))
    )
    return headers, job.report().select("target_id", "pos", F.array(*job.headers))


def _get_finished_targets(job: HarvestJob) -> DataFrame:
    if job.tests_titles:
        return job.targets
    valid_pages = job.pages.where(
        "is_ok" if job.needs_ok_page else F.array_size(job.listing.name) > 0
    )
    return job.targets.join(
        valid_pages.select(F.col("url").alias("start_url")), "start_url", "left_semi"
    )
