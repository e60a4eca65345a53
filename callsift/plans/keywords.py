"""Keyword search over calls: saved filters, digests, ranked search and candidate terms for new filters."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import words
from callsift.operators.keywords import match_titles
from callsift.operators.ordering import top_n_per_group
from callsift.plans.deadlines import DEFAULT_TODAY, filter_open_calls
from callsift.plans.harvest.run import harvest_calls
from callsift.plans.sheets import get_call_words
from callsift.sources.sheets import count_values
from callsift.sources.sinks import write_records
from callsift.sources.tables import read_table
from callsift.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

# Standard BM25 parameters: k1 controls term frequency saturation and b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75


def keyword_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved keyword filters over all titles ever reported. Each distinct title is matched once."""
    matches = match_titles(
        count_values(spark, data_dir, "title"),
        read_table(spark, data_dir, "keyword_sets"),
    )
    return matches.select("set_id", "title", "first_term", "n_rows")


def keyword_digest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    today: date = DEFAULT_TODAY,
    length: int = 10,
) -> DataFrame:
    """Return the matching open calls due soonest per saved filter, and write them as text partitioned by filter."""
    calls = filter_open_calls(
        harvest_calls(spark, data_dir, summaries=False), today
    ).select("link", "title", "due_date")
    matches = materialize(
        match_titles(calls, read_table(spark, data_dir, "keyword_sets"))
    )
    totals = matches.groupBy("set_id").agg(F.count("*").alias("n_matching"))
    earliest_due = top_n_per_group(
        matches, ["set_id"], ["due_date", "link"], length, "place"
    ).join(totals, "set_id")
    entry = F.format_string(
        "Title: %s\nLink: %s\nDeadline: %s",
        "title",
        "link",
        F.col("due_date").cast("string"),
    )
    digest = earliest_due.select(
        "set_id",
        "place",
        "link",
        "title",
        "due_date",
        "n_matching",
        entry.alias("entry"),
    )
    folder = resolve_output_folder(spark, output, "digests")
    write_records(
        digest, folder, F.concat("entry", F.lit("\n")), ["place"], split_by=["set_id"]
    )
    return digest


def call_search(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Rank all known calls by BM25 score over title and summary, and return the top `length` per keyword set."""
    tokenized = get_call_words(spark, data_dir)
    documents, corpus_stats = materialize_with_metrics(
        tokenized, size=F.count("*"), mean_length=F.avg(F.size("words"))
    )
    queries = read_table(spark, data_dir, "keyword_sets").select(
        "set_id",
        F.explode(F.array_distinct(words(F.array_join("terms", " ")))).alias("word"),
    )
    postings = materialize(
        documents.select(
            "link", F.size("words").alias("length"), F.explode("words").alias("word")
        )
        .join(queries, "word", "left_semi")
        .groupBy("link", "length", "word")
        .agg(F.count("*").alias("frequency"))
    )
    doc_freq = F.count("frequency")
    idf = postings.groupBy("word").agg(
        F.log(1 + (corpus_stats["size"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias(
            "rarity"
        )
    )

    term_freq = F.col("frequency")
    relative_length = F.col("length") / (corpus_stats["mean_length"] or 1.0)
    term_score = (
        F.col("rarity")
        * (BM25_K1 + 1)
        * term_freq
        / (term_freq + BM25_K1 * (1 - BM25_B + BM25_B * relative_length))
    )
    scores = (
        postings.join(materialize(queries.join(idf, "word")), "word")
        .groupBy("set_id", "link")
        .agg(F.sum(term_score).alias("score"))
    )
    # Compare scores rounded to nine decimals so that floating-point summation order cannot break ties.
    top_results = top_n_per_group(
        scores, ["set_id"], [F.round("score", 9).desc(), "link"], length, "place"
    )
    return top_results.select("set_id", "place", "link", "score")


def frequent_title_terms(
    spark: SparkSession, data_dir: str, min_share: float = 0.001, min_length: int = 4
) -> DataFrame:
    """Find the most frequent words in reported titles, as candidates for new filters. Words count once per row.

    Counts are exact. Each task pre-aggregates its words, so the shuffle size is bounded by the per-task vocabularies.
    """
    titles = count_values(spark, data_dir, "title")
    counts = (
        titles.select(
            "n_rows", F.explode(F.array_distinct(words("title"))).alias("word")
        )
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.sum("n_rows").alias("est_rows"))
    )
    return counts.where(
        F.col("est_rows") / counts.agg(F.sum("est_rows")).scalar() >= min_share
    )
