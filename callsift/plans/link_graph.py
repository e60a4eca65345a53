"""Link graph analysis of the archive: redirect resolution, crawl depth and journal PageRank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.layouts import generic, portal
from callsift.operators.graphs import (
    resolve_pointer_chains,
    find_nearest_roots,
    page_rank,
)
from callsift.operators.pages import get_current_pages, get_latest_captures
from callsift.operators.parse import unnest_non_null
from callsift.operators.skew import skew_join
from callsift.plans.frontier import get_seed_urls
from callsift.sources.tables import read_table
from callsift.workspace import materialize, materialize_with_cleanup


def resolve_redirect_chains(latest_captures: DataFrame) -> DataFrame:
    """Apply `resolve_pointer_chains` to the redirects in the latest captures."""
    return resolve_pointer_chains(
        latest_captures.select("url", "redirect_to").dropna().toDF("node", "target")
    )


def redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final URL so that watchlists can be updated, and flag redirect loops."""
    latest = materialize(
        get_latest_captures(read_table(spark, data_dir, "captures")).select(
            "url", "redirect_to", "is_ok"
        )
    )
    chains = resolve_redirect_chains(latest)
    has_ended = F.col("has_ended")
    outcome = (
        F.when(~has_ended, "loop")
        .when(F.col("is_ok"), "ok")
        .when(~F.col("is_ok"), "failed")
        .otherwise("not_captured")
    )
    return chains.join(
        latest.withColumnRenamed("url", "target"), "target", "left"
    ).select(
        F.col("node").alias("url"),
        F.when(has_ended, F.col("target")).alias("final_url"),
        F.when(has_ended, F.col("hops")).cast("int").alias("hops"),
        outcome.alias("outcome"),
    )


def _build_page_edges(pages: DataFrame, links_col: str) -> DataFrame:
    """Return the `source` -> `node` edges between the given pages, excluding self-links."""
    edges = pages.select(
        F.col("url").alias("source"), F.explode(links_col).alias("node")
    )
    nodes = pages.select(F.col("url").alias("node"))
    return skew_join(
        edges.where(F.col("source") != F.col("node")), nodes, "node", "left_semi"
    )


def crawl_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's hop count from the nearest seed page. Unreachable pages get a null depth."""
    pages = materialize(
        get_current_pages(
            read_table(spark, data_dir, "captures"), generic.outlinks
        ).select("url", "outlinks")
    )
    seeds = get_seed_urls(
        read_table(spark, data_dir, "crawl_targets"),
        read_table(spark, data_dir, "watchlists"),
    )
    roots = seeds.join(pages, "url", "left_semi").select(F.col("url").alias("node"))
    depths = materialize_with_cleanup(
        spark, lambda: find_nearest_roots(roots, _build_page_edges(pages, "outlinks"))
    )
    return pages.select("url").join(
        depths.toDF("url", "depth", "root_url"), "url", "left"
    )


def journal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score journals by PageRank over the links between their pages, to prioritize watching and crawling."""
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), portal.journal_outlinks
    )
    pages = pages.where(F.col("is_ok") & F.isnull("redirect_to")).select(
        "url", "journal_outlinks"
    )
    journals = materialize(unnest_non_null(pages, "journal_outlinks"))
    edges = _build_page_edges(journals, "links")
    in_degrees = edges.groupBy("node").agg(F.count("*").alias("n_linking"))
    scores = materialize_with_cleanup(
        spark, lambda: page_rank(journals.select(F.col("url").alias("node")), edges)
    )
    ranked = scores.join(in_degrees, "node", "left")
    return ranked.select(
        F.col("node").alias("url"),
        F.zeroifnull("n_linking").alias("n_linking"),
        "score",
    )
