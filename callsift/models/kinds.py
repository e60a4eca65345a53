"""Classify board posts by kind to fill in missing values."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callsift.functions.text import strip, words
from callsift.layouts import board
from callsift.models.common import (
    build_logistic_regression,
    save_and_reload_model,
    build_hashing_tf,
)
from callsift.operators.pages import get_current_pages
from callsift.operators.parse import unnest
from callsift.sources.sinks import write_table
from callsift.sources.tables import read_table
from callsift.workspace import materialize, resolve_output_folder

DEFAULT_TEST_FROM = date(2025, 6, 22)


def call_kind_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    test_from: date = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Predict the kind of every board post from its text, training on the posts that specify a kind.

    Pages fetched on or after `test_from` form the test set. Test accuracy per kind is written to the `accuracy` table.
    """
    folder = resolve_output_folder(spark, output, "kind-model")
    pages = get_current_pages(
        read_table(spark, data_dir, "captures"), board.post_wordings
    ).where("is_ok")
    given_kind = F.nullif(strip("kind"), F.lit(""))
    fold = (
        F.when(given_kind.isNull(), "unlabeled")
        .when(F.to_date("fetched_at") < F.lit(test_from), "train")
        .otherwise("test")
    )
    posts = unnest(pages, "post_wordings", "card_pos").select(
        "url",
        "card_pos",
        fold.alias("fold"),
        given_kind.alias("given_kind"),
        words("wording").alias("terms"),
    )
    posts = materialize(posts)
    predictions = save_and_reload_model(
        _fit_kind_classifier(posts.where(F.col("fold") == "train")), folder
    ).transform(posts)

    is_correct = (F.col("predicted_kind") == F.col("given_kind")).cast("int")
    test_by_kind = predictions.where(F.col("fold") == "test").groupBy("given_kind")
    write_table(
        test_by_kind.agg(
            F.count("*").alias("n_posts"), F.avg(is_correct).alias("accuracy")
        ),
        f"{folder}/accuracy",
    )
    return predictions.select("url", "card_pos", "fold", "given_kind", "predicted_kind")


def _fit_kind_classifier(examples: DataFrame) -> PipelineModel:
    """Fit a model that adds `predicted_kind`. If there are no training examples, the model always predicts null."""
    if examples.isEmpty():
        return PipelineModel(
            [
                SQLTransformer(
                    statement="SELECT *, string(null) AS predicted_kind FROM __THIS__"
                )
            ]
        )
    label_indexer = StringIndexer(inputCol="given_kind", outputCol="label").fit(
        examples
    )
    hashing_tf = build_hashing_tf()
    classifier = build_logistic_regression("label", 0.01, "multinomial").fit(
        hashing_tf.transform(label_indexer.transform(examples))
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_kind", labels=label_indexer.labels
    )
    return PipelineModel([hashing_tf, classifier, label_decoder])
