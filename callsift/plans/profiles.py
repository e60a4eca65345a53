"""Extraction driven by the `field_rules` table, so that new sites need no new code, and selector drift monitoring."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.functions.arrays import let, make_struct
from callsift.functions.times import truncate_to_month
from callsift.operators.pages import get_current_html, is_ok
from callsift.operators.parse import parse_pages
from callsift.operators.rules import (
    check_rule_matches,
    extract_rule_values,
    group_rules_by_scope,
    collect_selectors,
)
from callsift.operators.skew import ensure_min_parallelism
from callsift.sources.tables import read_table


def parse_with_rules(spark: SparkSession, data_dir: str, pages: DataFrame) -> DataFrame:
    """Parse the pages of known sites and attach the `rules` array for each site's layout."""
    layouts = read_table(spark, data_dir, "sites").select("site_id", "layout")
    rules = read_table(spark, data_dir, "field_rules")
    parsed = parse_pages(
        pages.join(layouts, "site_id"), collect_selectors(rules), all_text=False
    )
    return parsed.join(group_rules_by_scope(rules, "layout"), "layout")


def profile_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every rule to every page of its layout: one row per rule and card, with a fallback for missing fields."""
    pages = parse_with_rules(
        spark, data_dir, get_current_html(read_table(spark, data_dir, "captures"))
    )
    results = F.transform(
        "rules",
        lambda rule: rule.dropFields("path").withField(
            "values", extract_rule_values(rule)
        ),
    )
    cards = pages.select("url", F.inline(results)).select(
        "*", F.posexplode("values").alias("index", "value")
    )
    return cards.select(
        "rule_id",
        "url",
        (F.col("index") + 1).alias("card_pos"),
        "field_name",
        F.coalesce("value", "fallback").alias("field_value"),
        F.isnotnull("value").alias("found"),
    )


def selector_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule matches per site and month, and flag when matches per capture fall below half the previous month's."""

    def count_matches(rule: Column) -> Column:
        return let(
            check_rule_matches(rule),
            lambda matches: make_struct(
                rule_id=rule["rule_id"],
                n_cards=F.size(matches),
                n_found=F.size(F.array_remove(matches, False)),
            ),
        )

    captures = read_table(spark, data_dir, "captures").where(is_ok())
    captures = captures.select(
        "capture_id",
        "site_id",
        truncate_to_month("fetched_at").alias("month_start"),
        "html",
    )
    capture_counts = parse_with_rules(
        spark, data_dir, ensure_min_parallelism(captures)
    ).select(
        "capture_id",
        "site_id",
        "month_start",
        F.transform("rules", count_matches).alias("tallies"),
    )
    monthly_counts = (
        capture_counts.distinct()
        .select("site_id", "month_start", F.inline_outer("tallies"))
        .groupBy("rule_id", "site_id", "month_start")
        .agg(
            F.count("*").alias("n_captures"),
            F.sum("n_cards").alias("n_cards"),
            F.sum("n_found").alias("n_found"),
        )
    )
    month_window = Window.partitionBy("rule_id", "site_id").orderBy("month_start")
    # Cross-multiply as decimals to compare the two rates exactly and without overflow.
    n_found = F.col("n_found").cast("decimal(19)")
    n_captures = F.col("n_captures")
    drifted = (
        n_found * F.lag(n_captures).over(month_window) * 2
        < F.lag(n_found).over(month_window) * n_captures
    )
    return monthly_counts.withColumn("drifted", F.coalesce(drifted, F.lit(False)))
