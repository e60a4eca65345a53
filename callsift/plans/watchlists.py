"""Jobs for manually maintained journal watchlists: parsing, auditing, cleanup, suggestions and a journal directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.links import is_http_url
from callsift.functions.text import WHITE_SPACE_PATTERN, strip
from callsift.layouts import portal
from callsift.operators.pages import get_latest_captures
from callsift.operators.parse import unnest_non_null
from callsift.operators.skew import skew_join
from callsift.operators.suggestions import recommend_items
from callsift.plans.link_graph import resolve_redirect_chains
from callsift.sources.sinks import write_records
from callsift.sources.tables import read_table
from callsift.sources.watchlists import extract_watchlist_urls, read_watchlists
from callsift.workspace import materialize, resolve_output_folder

GONE_STATUSES = (404, 410)
BYTE_ORDER_MARK = "\N{BOM}"


def watchlist_urls(
    spark: SparkSession, data_dir: str, list_folder: str | None = None
) -> DataFrame:
    """Read watchlists from their table or a folder of text files into ordered rows, numbering any duplicates."""
    # Each window partition comes from a single input cell, so it always fits in one task.
    url_window = Window.partitionBy("target_id", "url").orderBy("pos")
    lines = extract_watchlist_urls(read_watchlists(spark, data_dir, list_folder))
    return lines.withColumn("occurrence", F.row_number().over(url_window))


def watchlist_audit(
    spark: SparkSession, data_dir: str, list_folder: str | None = None
) -> DataFrame:
    """Count each watchlist's entries and report empty lists, duplicates, broken links and redirects."""
    watchlists = read_watchlists(spark, data_dir, list_folder)
    urls = (
        extract_watchlist_urls(watchlists)
        .groupBy("target_id", "url")
        .agg(F.count("*").alias("n_lines"))
    )
    counts = (
        skew_join(
            urls, get_latest_captures(read_table(spark, data_dir, "captures")), "url"
        )
        .groupBy("target_id")
        .agg(
            F.sum("n_lines").alias("n_urls"),
            F.count("*").alias("n_distinct"),
            F.count_if("is_ok").alias("n_ok"),
            F.count_if(~F.col("is_ok")).alias("n_failed"),
            F.count_if(F.isnull("is_ok")).alias("n_not_captured"),
            F.count("redirect_to").alias("n_moved"),
        )
    )
    targets = (
        read_table(spark, data_dir, "crawl_targets")
        .where(F.col("job") == "watchlist")
        .select("target_id")
    )
    files = watchlists.select("target_id", F.lit(True).alias("has_file"))
    return (
        targets.join(files, "target_id", "left")
        .join(counts, "target_id", "left")
        .fillna(0)
        .fillna(False)
    )


def journal_directory(
    spark: SparkSession, data_dir: str, list_folder: str | None = None
) -> DataFrame:
    """Build a directory of journals from their pages, with each journal's name, update activity and watchlist count."""
    pages = get_latest_captures(
        read_table(spark, data_dir, "captures"), portal.journal_profile
    ).where("is_ok")
    watchlist_counts = (
        extract_watchlist_urls(read_watchlists(spark, data_dir, list_folder))
        .groupBy("url")
        .agg(F.count_distinct("target_id").alias("n_watchlists"))
    )
    return (
        unnest_non_null(pages.select("url", "journal_profile"), "journal_profile")
        .join(watchlist_counts, "url", "left")
        .fillna(0)
    )


def watchlist_cleanup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    list_folder: str | None = None,
) -> DataFrame:
    """Write a cleaned text copy of each watchlist, one folder per target, and return the action taken on each line.

    Redirects are resolved to their final URL and byte order marks are stripped. Invalid URLs, redirect loops,
    permanently missing pages and duplicates of an earlier journal are dropped and have a null `clean_url`. Lines with
    transient fetch failures are kept.
    """
    lines = extract_watchlist_urls(read_watchlists(spark, data_dir, list_folder))
    actions = materialize(
        assign_cleanup_actions(lines, get_latest_fetch_outcomes(spark, data_dir))
    )
    folder = resolve_output_folder(spark, output, "clean-lists")
    write_records(
        actions.dropna(subset="clean_url"),
        folder,
        F.col("clean_url"),
        ["line_no"],
        split_by=["target_id"],
    )
    return actions


def watchlist_suggestions(
    spark: SparkSession, data_dir: str, list_folder: str | None = None, count: int = 10
) -> DataFrame:
    """Recommend journals to add to each watchlist, based on co-occurrence with its journals in other watchlists.

    Only journals whose latest fetch succeeded are recommended. A watchlist's journals are the lines that are valid URLs
    as written, with redirects resolved. Redirect loops and permanently missing pages are excluded.
    """
    outcomes = get_latest_fetch_outcomes(spark, data_dir)
    lines = extract_watchlist_urls(read_watchlists(spark, data_dir, list_folder))
    valid_lines = lines.where(
        is_http_url(F.col("url")) & ~F.col("url").rlike(WHITE_SPACE_PATTERN)
    )
    journals = assign_cleanup_actions(valid_lines, outcomes).select(
        "target_id", "clean_url"
    )
    candidates = outcomes.where("is_ok").select(F.col("url").alias("item"))
    suggestions = recommend_items(
        journals.dropna().toDF("basket", "item"), candidates, count
    )
    return suggestions.withColumnsRenamed({"basket": "target_id", "item": "url"})


def get_latest_fetch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetch outcome of each URL's latest capture."""
    latest = get_latest_captures(read_table(spark, data_dir, "captures"))
    return materialize(latest.select("url", "redirect_to", "status", "is_ok"))


def assign_cleanup_actions(lines: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the cleanup `action` and resulting `clean_url` for each line."""
    lines = lines.withColumn("node", strip(F.ltrim("url", F.lit(BYTE_ORDER_MARK))))
    lines = lines.join(resolve_redirect_chains(outcomes), "node", "left").withColumn(
        "clean_url", F.coalesce("target", "node")
    )
    lines = skew_join(
        lines, outcomes.select(F.col("url").alias("clean_url"), "status"), "clean_url"
    )
    drop_reason = (
        F.when(~is_http_url(F.col("node")), "drop_junk")
        .when(~F.col("has_ended"), "drop_loop")
        .when(F.col("status").isin(*GONE_STATUSES), "drop_gone")
    )
    is_duplicate = (
        F.row_number().over(
            Window.partitionBy("target_id", "clean_url", drop_reason).orderBy("pos")
        )
        > 1
    )
    action = F.coalesce(
        drop_reason,
        F.when(is_duplicate, "drop_repeat")
        .when(F.col("has_ended"), "move")
        .otherwise("keep"),
    )
    clean_url = F.when(F.col("action").isin("keep", "move"), F.col("clean_url")).alias(
        "clean_url"
    )
    return lines.withColumn("action", action).select(
        "target_id", "line_no", "url", "action", clean_url
    )
