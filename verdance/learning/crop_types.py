"""Classify crop types from each field's yearly EVI profile."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.learning.models import (
    SEED,
    accuracy_by_class,
    fit_and_save,
    with_features,
)
from verdance.learning.profiles import MONTHS_PER_YEAR
from verdance.scaling.staging import materialize, materialize_and_measure
from verdance.sources.tables import write_table

HOLDOUT_MODULUS = 4


def build_crop_examples(profiles: DataFrame) -> DataFrame:
    """Add ``inputs``: monthly values from midwinter, their deltas, and the min and max. Requires ``is_southern``."""
    half_year = MONTHS_PER_YEAR // 2
    shifted = F.concat(
        F.slice("profile", half_year + 1, half_year), F.slice("profile", 1, half_year)
    )
    aligned = profiles.withColumn(
        "season", F.when(F.col("is_southern"), shifted).otherwise(F.col("profile"))
    )
    deltas = F.zip_with(
        F.slice("season", 2, MONTHS_PER_YEAR - 1),
        F.slice("season", 1, MONTHS_PER_YEAR - 1),
        lambda curr, prev: curr - prev,
    )
    min_max = F.array(F.array_min("season"), F.array_max("season"))
    return aligned.withColumn("inputs", F.concat("season", deltas, min_max))


def train_crop_classifier(profiles: DataFrame, output_dir: str) -> DataFrame:
    """Train on about 75% of the fields with a ``crop`` label and return ``predicted_crop`` for all other fields.

    Writes the ``model`` and holdout ``accuracy`` to ``output_dir``. Without training data, predictions are null.
    """
    is_training = F.col("crop").isNotNull() & (F.col("field_id") % HOLDOUT_MODULUS != 0)
    examples, metrics = materialize_and_measure(
        build_crop_examples(profiles).select("field_id", "crop", "inputs"),
        n_training=F.count_if(is_training),
    )
    train_df = examples.filter(is_training)
    inference_df = examples.filter(~is_training)
    if metrics["n_training"]:
        label_indexer = StringIndexer(inputCol="crop", outputCol="label").fit(train_df)
        forest = RandomForestClassifier(
            numTrees=60, maxDepth=8, minInstancesPerNode=2, seed=SEED
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_crop",
            labels=label_indexer.labels,
        )
        model = fit_and_save(
            Pipeline(stages=[forest, label_decoder]),
            label_indexer.transform(train_df),
            f"{output_dir}/model",
        )
        scored = model.transform(with_features(inference_df))
    else:
        scored = inference_df.withColumn("predicted_crop", F.lit(None).cast("string"))
    predictions = materialize(scored.select("field_id", "predicted_crop", "crop"))
    write_table(
        accuracy_by_class(predictions, F.col("crop"), F.col("predicted_crop")),
        f"{output_dir}/accuracy",
    )
    return predictions.drop("crop")
