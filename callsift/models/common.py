"""Shared helpers for model persistence, feature extraction and estimators."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql import functions as F

# Feature hashing keeps the model size fixed without dropping any terms.
N_FEATURES = 2**16
MAX_ITERATIONS = 30


def save_and_reload_model(model: PipelineModel, folder: str) -> PipelineModel:
    """Save a model to `<folder>/model` and reload it, so that scoring uses the same artifact as later runs."""
    model.write().overwrite().save(f"{folder}/model")
    return PipelineModel.load(f"{folder}/model")


def prefix_terms(prefix: str, terms: Column) -> Column:
    """Prefix terms with their source field, so that a word gets separate weights in a title and in body text."""
    return F.transform(terms, lambda term: F.concat_ws(":", F.lit(prefix), term))


def build_hashing_tf() -> HashingTF:
    """Build a transformer that hashes all of a row's `terms` into a binary `features` vector."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=N_FEATURES, binary=True
    )


def build_logistic_regression(
    label_col: str, regularization: float, family: str = "binomial"
) -> LogisticRegression:
    """Build a logistic regression without standardization, so rare terms are penalized most and do not overfit."""
    return LogisticRegression(
        labelCol=label_col,
        family=family,
        regParam=regularization,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
