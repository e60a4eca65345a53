"""Predict the probability of a binary outcome from term features."""

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callsift.models.common import (
    build_logistic_regression,
    save_and_reload_model,
    build_hashing_tf,
)
from callsift.workspace import materialize


def fit_and_score(
    df: DataFrame, label_col: str, folder: str, regularization: float
) -> DataFrame:
    """Fit a logistic regression for `label_col` on the 'train' `fold`, then replace `terms` with `score` in all rows.

    One smoothing example with no terms is added per class. This ensures a model can be fitted even if the fold is
    empty or has a single class, and that no score is exactly 0 or 1.
    """
    df = materialize(df)
    smoothing_df = df.sparkSession.range(2, numPartitions=1).select(F.array(), "id")
    train_df = df.where(F.col("fold") == "train").select(
        "terms", F.col(label_col).cast("double").alias("outcome")
    )
    pipeline = Pipeline(
        stages=[
            build_hashing_tf(),
            build_logistic_regression("outcome", regularization),
        ]
    )
    model = save_and_reload_model(pipeline.fit(train_df.union(smoothing_df)), folder)
    return model.transform(df).select(
        *df.drop("terms").columns, vector_to_array("probability")[1].alias("score")
    )
