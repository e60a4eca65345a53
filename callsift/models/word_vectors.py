"""Latent semantic analysis over the full vocabulary, implemented with joins and aggregations.

The dominant subspace of the document-term matrix is found by subspace iteration (Halko et al. 2011): word vectors are
repeatedly aggregated into text vectors and back. Vectors are stored as DataFrame rows, so this scales to any vocabulary
size; only their small Gram matrix is collected to the driver.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callsift.operators.skew import skew_join
from callsift.workspace import materialize, materialize_with_metrics

PASSES, STEPS_PER_PASS = 3, 2


def fit_word_vectors(text_words: DataFrame, n_texts: int, dimensions: int) -> DataFrame:
    """Return each `word` with its IDF (`rarity`) and `vector`, fitted on distinct (`text`, `word`) rows."""
    idf = text_words.groupBy("word").agg(
        F.log((n_texts + 1) / F.count("*")).alias("rarity")
    )
    entries = materialize(_add_idf_weights(text_words, idf))
    initial_values = (
        F.xxhash64("word", F.lit(axis)) / 2.0**63 for axis in range(dimensions)
    )
    vectors = idf.select("word", F.array(*initial_values).alias("vector"))
    components = [F.col("vector")[axis] for axis in range(dimensions)]
    for _ in range(PASSES):
        for _ in range(STEPS_PER_PASS):
            vectors = _sum_weighted_vectors(
                entries,
                _sum_weighted_vectors(entries, vectors, "word", dimensions),
                "text",
                dimensions,
            )
        dot_products = F.array(
            *(F.zeroifnull(F.sum(x * y)) for x in components for y in components)
        )
        vectors, metrics = materialize_with_metrics(vectors, products=dot_products)
        vectors = vectors.withColumn(
            "vector", _orthonormalize(np.reshape(metrics["products"], (dimensions, -1)))
        )
    return vectors.join(idf, "word")


def compute_text_vectors(
    text_words: DataFrame, word_vectors: DataFrame, dimensions: int
) -> DataFrame:
    """Compute a `vector` for each `text` that has at least one word in the vocabulary."""
    entries = _add_idf_weights(text_words, word_vectors.select("word", "rarity"))
    return _sum_weighted_vectors(entries, word_vectors, "word", dimensions)


def _add_idf_weights(text_words: DataFrame, idf: DataFrame) -> DataFrame:
    """Add `weight`: the word's IDF, L2-normalized within each text."""
    entries = skew_join(text_words, idf, "word", "inner")
    norms = entries.groupBy("text").agg(
        F.sqrt(F.sum(F.pow("rarity", 2))).alias("length")
    )
    return entries.join(norms, "text").select(
        "text", "word", (F.col("rarity") / F.col("length")).alias("weight")
    )


def _sum_weighted_vectors(
    entries: DataFrame, vectors: DataFrame, join_key: str, dimensions: int
) -> DataFrame:
    """Compute the weighted sum of word vectors per text, or of text vectors per word, depending on `join_key`."""
    sums = (
        F.sum(F.col("weight") * F.col("vector")[axis]) for axis in range(dimensions)
    )
    group_key = "text" if join_key == "word" else "word"
    return (
        skew_join(entries, vectors, join_key, "inner")
        .groupBy(group_key)
        .agg(F.array(*sums).alias("vector"))
    )


def _orthonormalize(gram_matrix: np.ndarray) -> Column:
    """Transform `vector` so its axes are orthonormal across all words. Axes with negligible eigenvalues become zero."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
    basis = eigenvectors * np.where(is_nonzero, eigenvalues, np.inf) ** -0.5
    component_exprs = (
        " + ".join(
            f"vector[{index}] * {coefficient}D"
            for index, coefficient in enumerate(axis)
        )
        for axis in basis.T.tolist()
    )
    return F.array(*map(F.expr, component_exprs))
