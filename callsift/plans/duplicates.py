"""Detect duplicate calls published under different links."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import words
from callsift.operators.graphs import connected_components
from callsift.operators.similarity import find_similar_pairs
from callsift.operators.skew import skew_join
from callsift.plans.sheets import consolidate_calls
from callsift.sources.sheets import read_sheet_values
from callsift.workspace import materialize

# Shorter titles are too generic to identify a call.
MIN_WORDS_TO_GROUP = 5
MIN_WORDS_TO_COMPARE = 4
BOILERPLATE_WORDS = ["call", "for", "papers", "special", "issue", "cfp"]


def call_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group links that refer to the same call, even if it was retitled, moved or reposted between reports.

    Groups are connected components, where two links are connected if they ever shared a normalized title.
    """
    rows = read_sheet_values(spark, data_dir, "link", "title").where(
        F.isnotnull("link")
    )
    title_key = F.when(
        F.size(words("title")) >= MIN_WORDS_TO_GROUP, F.array_join(words("title"), " ")
    )
    titles = materialize(
        rows.select("link", "title")
        .distinct()
        .select("link", title_key.alias("title_key"))
    )
    # Connecting each link to the minimum link for its title gives the same components as generating all pairs.
    min_links = titles.groupBy("title_key").agg(F.min("link").alias("other"))
    edges = skew_join(titles, min_links, "title_key", "inner").select(
        F.col("link").alias("one"), "other"
    )
    components = connected_components(edges)
    component_sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    groups = skew_join(components, component_sizes, "component").withColumnRenamed(
        "node", "link"
    )
    return (
        titles.select("link")
        .distinct()
        .join(groups, "link", "left")
        .select(
            "link",
            F.coalesce("component", "link").alias("group_link"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def similar_calls(
    spark: SparkSession, data_dir: str, threshold: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Find all pairs of near-duplicate calls by title word overlap, so they can be deduplicated for readers."""
    title_words = F.array_except(words("title"), F.lit(BOILERPLATE_WORDS))
    calls = consolidate_calls(spark, data_dir).select(
        F.col("link").alias("item"), title_words.alias("words")
    )
    pairs = find_similar_pairs(
        calls.where(F.size("words") >= MIN_WORDS_TO_COMPARE), threshold
    )
    return pairs.toDF("link_a", "link_b", "similarity")
