"""Forecast deadline extensions."""

from datetime import date

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import strip, words
from callsift.layouts import board
from callsift.models.chance import fit_and_score
from callsift.models.common import prefix_terms
from callsift.operators.pages import CAPTURE_ORDER, is_ok, extract_from_captures
from callsift.operators.parse import unnest
from callsift.plans.history import get_due_date_observations
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import resolve_output_folder

DEFAULT_TEST_FROM = date(2025, 3, 1)
DEFAULT_RECENT_FROM = date(2025, 5, 1)
# A call gets one feature term per threshold that its remaining days reach, so a linear model can fit nonlinear effects.
DAYS_LEFT_STEPS = list(range(0, 181, 15))


def extension_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
    recent_from: date = DEFAULT_RECENT_FROM,
) -> DataFrame:
    """Estimate the probability that a board call's deadline will be extended, based on its first observation.

    Calls first seen before `test_from` form the training set. Those from then until `recent_from` form the test set,
    whose ROC AUC is written to the `quality` table. Later calls are too recent to have a reliable outcome.
    """
    folder = resolve_output_folder(spark, output, "extension-forecast")
    captures = read_table(spark, data_dir, "captures").where(is_ok())
    posts = unnest(
        extract_from_captures(
            captures, board.post_wordings, "url", "site_id", *CAPTURE_ORDER
        ),
        "post_wordings",
        "card_pos",
    )
    observation = F.struct("fetched_at", "due_date", "site_id", "kind", "wording")
    calls = (
        get_due_date_observations(posts)
        .groupBy("url", "link")
        .agg(
            F.min_by(observation, F.struct(*CAPTURE_ORDER)).alias("first"),
            F.max("due_date").alias("latest_due"),
        )
        .select("url", "link", "first.*", "latest_due")
    )
    first_seen_date = F.to_date("fetched_at")
    fold = (
        F.when(first_seen_date < F.lit(test_from), "train")
        .when(first_seen_date < F.lit(recent_from), "test")
        .otherwise("recent")
    )
    days_left = F.date_diff("due_date", first_seen_date)
    feature_terms = F.concat(
        prefix_terms("site", F.array("site_id")),
        prefix_terms("kind", F.array(strip("kind"))),
        prefix_terms(
            "days_left",
            F.filter(F.lit(DAYS_LEFT_STEPS), lambda threshold: days_left >= threshold),
        ),
        words("wording"),
    )
    examples = calls.select(
        "url",
        "link",
        F.col("fetched_at").alias("first_seen"),
        F.col("due_date").alias("first_due"),
        (F.col("latest_due") > F.col("due_date")).alias("extended"),
        fold.alias("fold"),
        feature_terms.alias("terms"),
    )
    scored = fit_and_score(examples, "extended", folder, regularization=0.02)

    test_set = scored.where(F.col("fold") == "test").withColumn(
        "label", F.col("extended").cast("double")
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(test_set)
    counts = F.count("*").alias("n_calls"), F.count_if("extended").alias("n_extended")
    write_table(
        test_set.agg(*counts, F.lit(auc).alias("area_under_roc")), f"{folder}/quality"
    )
    return scored
