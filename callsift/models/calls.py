"""Classify journal updates as real calls or other updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.links import prepend_base_url
from callsift.functions.text import words
from callsift.layouts import portal
from callsift.models.chance import fit_and_score
from callsift.models.common import N_FEATURES, prefix_terms
from callsift.operators.ordering import keep_last
from callsift.operators.pages import get_current_pages, with_base_url
from callsift.operators.parse import unnest
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import resolve_output_folder

DEFAULT_TEST_FROM = date(2025, 6, 25)


def call_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train a classifier on reader labels to detect calls in journal updates, including those the keywords miss.

    Labels from `test_from` onwards form the test set, on which the `accuracy` table compares the model with the
    keyword baseline.
    """
    folder = resolve_output_folder(spark, output, "call-classifier")
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), portal.update_cards
    )
    cards = with_base_url(
        unnest(pages, "update_cards", "card_pos"), read_table(spark, data_dir, "sites")
    )
    links = _aggregate_terms_by_link(
        cards.where(F.isnotnull("href")).withColumn(
            "link", prepend_base_url("base", "href")
        )
    )
    labels = read_table(spark, data_dir, "card_labels").where(F.isnotnull("is_call"))
    fold = (
        F.when(F.isnull("is_call"), "unlabeled")
        .when(F.to_date("labeled_at") < F.lit(test_from), "train")
        .otherwise("test")
    )
    examples = links.join(
        keep_last(labels, ["link"], ["labeled_at", "label_id"]), "link", "left"
    ).select(
        "link",
        fold.alias("fold"),
        F.col("is_call").alias("label"),
        "has_keyword",
        "terms",
    )
    scored = fit_and_score(examples, "label", folder, regularization=0.003).withColumn(
        "predicted", F.col("score") >= 0.5
    )

    accuracy = scored.where(F.col("fold") == "test").agg(
        F.count("*").alias("n_links"),
        F.avg((F.col("predicted") == F.col("label")).cast("int")).alias(
            "model_accuracy"
        ),
        F.avg((F.col("has_keyword") == F.col("label")).cast("int")).alias(
            "keyword_accuracy"
        ),
    )
    write_table(accuracy, f"{folder}/accuracy")
    return scored.drop("has_keyword")


def _aggregate_terms_by_link(cards: DataFrame) -> DataFrame:
    """Collect the distinct `terms` across each link's cards, and set `has_keyword` if any title matches a keyword.

    A link can appear on any number of cards, so terms are hashed to a fixed range to bound the collected list.
    """
    terms = F.concat(prefix_terms("title", words("title")), words("teaser"))
    hashed_terms = F.transform(
        terms, lambda term: F.pmod(F.xxhash64(term), 4 * N_FEATURES)
    )
    features = (
        cards.select("link", "title", "teaser")
        .distinct()
        .withColumn("has_keyword", portal.is_call(F.col("title")))
    )
    features = features.withColumn("term", F.explode_outer(hashed_terms))
    link_terms = features.groupBy("link", "term").agg(F.max("has_keyword").alias("any"))
    return link_terms.groupBy("link").agg(
        F.max("any").alias("has_keyword"), F.collect_list("term").alias("terms")
    )
