"""Parse deadlines into dates to report which calls are open, when they close, and whether the sources agree."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.deadlines import due_date, extract_date_text
from callsift.functions.links import prepend_base_url
from callsift.functions.text import is_filled
from callsift.layouts import portal
from callsift.operators.ordering import add_row_numbers
from callsift.operators.pages import get_current_pages, with_base_url
from callsift.plans.cards import build_update_feed
from callsift.plans.harvest.job import CALL_KEY
from callsift.plans.harvest.run import harvest_calls
from callsift.sources.sheets import count_values
from callsift.sources.tables import read_table
from callsift.workspace import materialize

DEFAULT_TODAY = date(2025, 7, 1)


def deadline_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sheets' free-text deadlines into dates, flagging unparseable values instead of guessing."""
    deadline = F.col("deadline")
    outcome = (
        F.when(F.isnotnull("due_date"), "parsed")
        .when(extract_date_text(deadline) != "", "impossible")
        .otherwise("unreadable")
    )
    deadline_counts = count_values(spark, data_dir, "deadline").withColumn(
        "due_date", due_date(deadline)
    )
    return deadline_counts.select(
        "deadline", "due_date", outcome.alias("outcome"), "n_rows"
    )


def filter_open_calls(calls: DataFrame, today: date) -> DataFrame:
    """Return one row per link whose latest due date is on or after `today`, using the first row with that date."""
    dated_calls = calls.where(is_filled("link")).withColumn(
        "due_date", due_date(F.col("deadline"))
    )
    days_left = F.date_diff("due_date", F.lit(today))
    call = F.struct(
        "site_id", "journal", "title", "due_date", days_left.alias("days_left")
    )
    links = (
        dated_calls.where(F.isnotnull("due_date"))
        .groupBy("link")
        .agg(
            F.min_by(call, F.struct(-days_left, *CALL_KEY)).alias("call"),
            F.count_distinct("target_id").alias("n_targets"),
        )
    )
    return links.select("link", "call.*", "n_targets").where(F.col("days_left") >= 0)


def open_calls(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List the open calls across all publishers, deduplicated by link and ranked by earliest deadline."""
    calls = filter_open_calls(harvest_calls(spark, data_dir, summaries=False), today)
    return add_row_numbers(calls, [], ["due_date", "link"], "place").select(
        "link", "place", *calls.drop("link").columns
    )


def deadline_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls by subject and deadline month, with subtotals. `grain` distinguishes subtotals from null groups."""
    subjects = read_table(spark, data_dir, "crawl_targets").select(
        "target_id", "subject"
    )
    calls = (
        harvest_calls(spark, data_dir, summaries=False)
        .where(is_filled("link"))
        .join(subjects, "target_id")
    )
    grain = F.get(
        F.lit(["subject_month", "subject", "month", "total"]),
        F.grouping_id().cast("int"),
    )
    # Pre-aggregate duplicates, because the cube and the distinct counts expand every input row into several.
    return (
        calls.groupBy(
            "subject",
            F.trunc(due_date(F.col("deadline")), "month").alias("due_month"),
            "site_id",
            "link",
        )
        .agg(F.count("*").alias("n_rows"))
        .cube("subject", "due_month")
        .agg(
            grain.alias("grain"),
            F.count_distinct("link").alias("n_calls"),
            F.count_distinct("site_id").alias("n_sites"),
            F.sum("n_rows").alias("n_rows"),
        )
        .select("grain", "subject", "due_month", "n_calls", "n_sites", "n_rows")
    )


def deadline_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each call's card deadline with its detail page, to find conflicts and deadlines that the reports miss."""
    captures = read_table(spark, data_dir, "captures")
    pages = materialize(
        get_current_pages(captures, portal.update_cards, portal.detail_deadline)
    )
    cards = build_update_feed(pages).where(F.col("is_call") & F.isnotnull("href"))
    links = (
        with_base_url(cards, read_table(spark, data_dir, "sites"))
        .groupBy(prepend_base_url("base", "href").alias("link"))
        .agg(
            F.count("*").alias("n_cards"),
            F.max(due_date(F.col("deadline"))).alias("card_due"),
        )
    )
    details = pages.where(F.isnotnull("detail_deadline.deadline")).select(
        F.col("url").alias("link"),
        due_date(F.col("detail_deadline.deadline")).alias("detail_due"),
    )
    days_apart = F.date_diff("detail_due", "card_due")
    verdict = (
        F.when(days_apart == 0, "agree")
        .when(days_apart != 0, "conflict")
        .when(F.isnotnull("card_due"), "card_only")
        .when(F.isnotnull("detail_due"), "detail_only")
        .otherwise("unknown")
    )
    return links.join(details, "link", "left").withColumns(
        {"verdict": verdict, "days_apart": days_apart}
    )
