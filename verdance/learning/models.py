"""Shared helpers for training, saving and evaluating models."""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEED = 20220315


def with_features(df: DataFrame) -> DataFrame:
    """Add the ``features`` vector column required by Spark ML, built from the ``inputs`` array."""
    return df.withColumn("features", array_to_vector(F.col("inputs")))


def fit_and_save(estimator: Estimator, train_df: DataFrame, model_dir: str) -> Model:
    """Fit on rows with ``inputs``, save the model to a new directory, and return the reloaded model.

    A freshly fitted model can hold a training summary that references the session, which cannot be serialized to tasks.
    """
    model = estimator.fit(with_features(train_df))
    model.write().save(model_dir)
    return type(model).load(model_dir)


def accuracy_by_class(df: DataFrame, actual: Column, predicted: Column) -> DataFrame:
    """Compute counts, recall (as ``accuracy``), precision and F1 per class and over ``all`` labelled rows."""
    confusion_matrix = (
        df.filter(actual.isNotNull())
        .groupBy(
            actual.cast("string").alias("actual"),
            predicted.cast("string").alias("predicted"),
        )
        .agg(F.count("*").alias("n"))
    )
    class_name = F.col("class")
    is_total = F.col("class").isNull()
    classes = F.array_distinct(F.array("actual", "predicted", F.lit(None)))

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    n_actual, n_predicted = (
        count_where(is_total | (F.col(column) == class_name))
        for column in ("actual", "predicted")
    )
    n_correct = count_where(F.col("actual") == F.col("predicted"))
    return (
        confusion_matrix.withColumn("class", F.explode(classes))
        .groupBy("class")
        .agg(
            n_actual.alias("n_actual"),
            n_predicted.alias("n_predicted"),
            F.try_divide(n_correct, n_actual).alias("accuracy"),
            F.try_divide(n_correct, n_predicted).alias("precision"),
            (2 * n_correct / (n_actual + n_predicted)).alias("f1"),
        )
        .fillna({"class": "all"})
    )
