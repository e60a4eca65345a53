"""User-facing reports for each harvest job, with job-specific headers and placeholders for missing values.

Each run overwrites two tables in `<output>/<job>-report`: `report`, ordered by target and position, and `issues`, which
lists every skipped target, journal and card with a reason. A bad page never blocks processing of the others.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.paragraphs import SUMMARY_LENGTH
from callsift.layouts.portal import CALL_KEYWORDS
from callsift.plans.harvest.board import BoardJob
from callsift.plans.harvest.catalog import CatalogJob
from callsift.plans.harvest.homepage import HomepageJob
from callsift.plans.harvest.job import CALL_KEY, HarvestJob
from callsift.plans.harvest.library import LibraryJob
from callsift.plans.harvest.run import read_inputs
from callsift.plans.harvest.search import SearchJob
from callsift.plans.harvest.watchlist import WatchlistJob
from callsift.sources.sinks import write_csv, write_records, write_table
from callsift.workspace import run_concurrently, resolve_output_folder

REPORT_WRITERS = {"parquet": write_table, "csv": write_csv}


def publish_report(
    spark: SparkSession,
    data_dir: str,
    job_type: type[HarvestJob],
    output: str | None,
    file_format: str,
    **options,
) -> DataFrame:
    """Run one job, write its report and side outputs, and return the written rows with internal column names."""
    if file_format not in REPORT_WRITERS:
        raise ValueError(
            f"Unknown report format {file_format!r}; choose one of {list(REPORT_WRITERS)}"
        )
    folder = resolve_output_folder(spark, output, f"{job_type.name}-report")
    job = job_type(read_inputs(spark, data_dir, [job_type], **options))
    job.store_shared_steps()

    def write_report() -> DataFrame:
        report = job.report().orderBy(*CALL_KEY).withColumnsRenamed(job.headers)
        written = REPORT_WRITERS[file_format](report, f"{folder}/report").toDF(
            *CALL_KEY, *job.headers
        )
        if (record := job.printed_record()) is not None:
            write_records(
                written, f"{folder}/records", F.concat(record, F.lit("\n")), CALL_KEY
            )
        return written

    side_writes = (
        partial(write_table, df, f"{folder}/{name}")
        for name, df in job.side_tables().items()
    )
    return run_concurrently(spark, write_report, *side_writes)[0]


def search_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    keywords: Sequence[str] = CALL_KEYWORDS,
    summary_budget: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Harvest paginated journal searches: one row per search and call, with its journal, deadline and summary."""
    return publish_report(
        spark,
        data_dir,
        SearchJob,
        output,
        file_format,
        keywords=keywords,
        summary_budget=summary_budget,
    )


def watchlist_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    list_folder: str | None = None,
    keywords: Sequence[str] = CALL_KEYWORDS,
) -> DataFrame:
    """Harvest calls from the journal pages in manually maintained watchlists. The `lists` table holds their sizes."""
    return publish_report(
        spark,
        data_dir,
        WatchlistJob,
        output,
        file_format,
        list_folder=list_folder,
        keywords=keywords,
    )


def catalog_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
    summary_budget: int = SUMMARY_LENGTH,
) -> DataFrame:
    """Harvest publishers' catalogs of calls, with a summary from each call's detail page."""
    return publish_report(
        spark, data_dir, CatalogJob, output, file_format, summary_budget=summary_budget
    )


def board_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Harvest every post on society boards. The posts are also written as text to the `records` folder."""
    return publish_report(spark, data_dir, BoardJob, output, file_format)


def library_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Harvest special-issue collections from long library result pages."""
    return publish_report(spark, data_dir, LibraryJob, output, file_format)


def homepage_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Harvest the open special issues on journals' home pages. The folder `records` holds them as text."""
    report = publish_report(spark, data_dir, HomepageJob, output, file_format)
    return report.withColumn("printed", HomepageJob.printed_record())
