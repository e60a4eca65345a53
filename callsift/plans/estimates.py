"""Sketches and approximate statistics over the whole archive, for sizing and tuning crawls."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import resolved
from callsift.functions.times import truncate_to_month
from callsift.layouts import generic
from callsift.operators.membership import build_bloom_filter, probe_bloom_filter
from callsift.operators.pages import get_current_pages, is_ok, extract_from_captures
from callsift.sources.sheets import read_sheet_values
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.sources.web import TIMEOUT_SECONDS
from callsift.workspace import resolve_output_folder

# 2**14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14
PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def approx_link_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate how many distinct URLs each site links to, per month and overall (rows with a null month).

    Stores one HLL sketch per site and month, which `estimate_links_in_month_range` can merge over any range of months.
    """
    captures = (
        read_table(spark, data_dir, "captures")
        .where(is_ok())
        .withColumn("month_start", truncate_to_month("fetched_at"))
    )
    pages = extract_from_captures(
        captures, generic.hrefs, "capture_id", "url", "site_id", "month_start"
    ).distinct()
    link_hash = F.xxhash64(resolved(F.col("url"), F.col("href")))
    sketches = (
        pages.withColumn("href", F.explode_outer("hrefs"))
        .where(F.isnotnull("href"))
        .groupBy("site_id", "month_start")
        .agg(
            F.count("*").alias("n_links"),
            F.hll_sketch_agg(link_hash, SKETCH_LG_CONFIG_K).alias("sketch"),
        )
    )
    stored = write_table(
        sketches, resolve_output_folder(spark, output, "link-sketches")
    )
    monthly_counts = stored.withColumn(
        "distinct_links", F.hll_sketch_estimate("sketch")
    ).drop("sketch")
    return monthly_counts.unionByName(
        estimate_links_in_month_range(stored), allowMissingColumns=True
    )


def estimate_links_in_month_range(
    sketches: DataFrame, start: date = date.min, end: date = date.max
) -> DataFrame:
    """Return total and estimated distinct link counts per site for the months from `start` to `end`, inclusive."""
    in_range = sketches.where(
        F.col("month_start").between(start.replace(day=1).isoformat(), end.isoformat())
    )
    return in_range.groupBy("site_id").agg(
        F.sum("n_links").alias("n_links"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_links"),
    )


def approx_fetch_times(
    spark: SparkSession, data_dir: str, limit_ms: int = TIMEOUT_SECONDS * 1000
) -> DataFrame:
    """Estimate each site's response-time percentiles, for tuning request delays and timeouts."""
    timings = (
        read_table(spark, data_dir, "captures")
        .select("capture_id", "site_id", "elapsed_ms")
        .dropna()
        .distinct()
    )
    site_stats = timings.groupBy("site_id").agg(
        F.count("*").alias("n_requests"),
        F.count_if(F.col("elapsed_ms") > limit_ms).alias("n_over_limit"),
        F.percentile_approx("elapsed_ms", list(PERCENTILES.values())).alias(
            "percentiles"
        ),
    )
    percentile_cols = {
        name: F.get("percentiles", index) for index, name in enumerate(PERCENTILES)
    }
    return site_stats.withColumns(percentile_cols).drop("percentiles")


def seen_link_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store a Bloom filter of reported links and check all page links against it. False means definitely new."""
    seen = read_sheet_values(spark, data_dir, "link").where(F.isnotnull("link"))
    n_seen = seen.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("link", SKETCH_LG_CONFIG_K))
    ).first()[0]
    bloom_filter = write_table(
        build_bloom_filter(seen, "link", n_seen),
        resolve_output_folder(spark, output, "seen-links"),
    )
    pages = get_current_pages(read_table(spark, data_dir, "captures"), generic.outlinks)
    candidates = (
        pages.select(F.explode_outer("outlinks").alias("link")).dropna().distinct()
    )
    return probe_bloom_filter(candidates, "link", bloom_filter, "maybe_seen")
