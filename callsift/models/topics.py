"""Unsupervised clustering of calls into topics."""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callsift.models.common import save_and_reload_model
from callsift.models.word_vectors import fit_word_vectors, compute_text_vectors
from callsift.operators.ordering import top_n_per_group
from callsift.operators.skew import skew_join
from callsift.plans.sheets import get_call_words
from callsift.sources.sinks import write_table
from callsift.workspace import (
    materialize,
    materialize_with_count,
    resolve_output_folder,
)

WORDS_PER_TOPIC = 5


def call_topics(
    spark: SparkSession, data_dir: str, output: str | None = None, n_topics: int = 12
) -> DataFrame:
    """Cluster all known calls into topics by title and summary, and label each topic with its most distinctive words.

    Short texts rarely share a word, so k-means on bag-of-words features produces one giant cluster. It runs instead on
    embeddings in which texts are close if their words often co-occur. The full vocabulary is used, and calls with the
    same set of words are deduplicated into one text. The saved model consists of the `words` table and the clusters in
    `model`.
    """
    folder = resolve_output_folder(spark, output, "topics")
    calls = get_call_words(spark, data_dir).withColumn(
        "words", F.sort_array(F.array_distinct("words"))
    )
    calls = materialize(
        calls.where(F.size("words") > 0).withColumn("text", F.xxhash64("words"))
    )
    texts, n_texts = materialize_with_count(calls.select("text", "words").distinct())
    text_words = texts.select("text", F.explode("words").alias("word"))

    word_vectors = write_table(
        fit_word_vectors(text_words, n_texts, n_topics), f"{folder}/words"
    )
    text_vectors = materialize(compute_text_vectors(text_words, word_vectors, n_topics))
    model = save_and_reload_model(_fit_kmeans(text_vectors, n_topics), folder)
    topics = model.transform(_convert_to_ml_vectors(text_vectors)).select(
        "text", (F.col("prediction") + 1).alias("topic")
    )

    calls = materialize(skew_join(calls, topics, "text"))
    # There is one row of top words per topic, so this broadcast has at most `n_topics` rows.
    return calls.join(F.broadcast(_find_top_topic_words(calls)), "topic").select(
        "link", "topic", "top_words"
    )


def _convert_to_ml_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("vector", array_to_vector("vector"))


def _fit_kmeans(text_vectors: DataFrame, n_topics: int) -> PipelineModel:
    """Fit k-means on the distinct normalized vectors. It needs at least two vectors, and at least one per cluster."""
    padding = text_vectors.sparkSession.range(2, numPartitions=1).select(
        "id", F.array_repeat("id", n_topics)
    )
    normalizer = Normalizer(inputCol="vector", outputCol="features")
    distinct_vectors = (
        normalizer.transform(_convert_to_ml_vectors(text_vectors.union(padding)))
        .groupBy("features")
        .count()
    )
    distinct_vectors, n_distinct = materialize_with_count(distinct_vectors)
    kmeans = KMeans(
        k=min(n_topics, n_distinct), weightCol="count", initMode="random", seed=1
    )
    return PipelineModel([normalizer, kmeans.fit(distinct_vectors)])


def _find_top_topic_words(calls: DataFrame) -> DataFrame:
    """Return each topic's top words: those that are frequent in its calls and rare in other topics."""
    word_counts = (
        calls.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
    )
    weight = F.pow("count", 2) / F.sum("count").over(Window.partitionBy("word"))
    top_words = top_n_per_group(
        word_counts.withColumn("weight", weight),
        ["topic"],
        [F.desc("weight"), "word"],
        WORDS_PER_TOPIC,
        "place",
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
    return top_words.groupBy("topic").agg(
        F.array_join(sorted_words, " ").alias("top_words")
    )
