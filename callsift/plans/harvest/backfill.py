"""Backfill point-in-time snapshots of the search report."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.operators.pages import get_latest_captures
from callsift.plans.harvest.run import read_inputs
from callsift.plans.harvest.search import SearchJob
from callsift.sources.sinks import overwrite_partitions
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

BACKFILL_DATES = (date(2025, 3, 1), date(2025, 5, 1), date(2025, 7, 1))


def get_pages_as_of(captures: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Return the latest capture per URL before each `as_of` date. Captures shared across dates are parsed once."""
    dates = sorted(set(dates))
    valid_from = F.coalesce(
        *(F.when(F.to_date("fetched_at") < F.lit(day), F.lit(day)) for day in dates)
    )
    captures = captures.where(
        F.col("fetched_at") < F.lit(dates[-1]).cast("timestamp_ntz")
    )
    pages = get_latest_captures(
        captures.withColumn("since", valid_from),
        *SearchJob.extractors,
        within=["since"]
    )
    # Each URL has at most one row per date here, so window partitions are small.
    pages = materialize(
        pages.withColumn(
            "until", F.lead("since").over(Window.partitionBy("url").orderBy("since"))
        )
    )
    as_of = F.col("as_of")
    in_valid_range = (as_of >= F.col("since")) & (
        F.isnull("until") | (as_of < F.col("until"))
    )
    return pages.withColumn("as_of", F.explode(F.lit(dates))).where(in_valid_range)


def search_report_backfill(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Rebuild the search report for past dates from the capture history, in a single query plan.

    Snapshots are partitioned by date, and only the partitions for the given dates are overwritten.
    """
    pages = get_pages_as_of(read_table(spark, data_dir, "captures"), dates)
    report = SearchJob(
        replace(read_inputs(spark, data_dir, [SearchJob], pages), editions=["as_of"])
    ).report()
    snapshots = overwrite_partitions(
        report, resolve_output_folder(spark, output, "search-snapshots"), "as_of", dates
    )
    return snapshots.where(F.col("as_of").isin(*dates))
