"""Classify pixels as clear land, cloud, shadow, snow or water, using supplied class masks as training labels."""

from __future__ import annotations

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.keys import product_scene_id
from verdance.grids import CLASS_NAMES, CLEAR, WATER
from verdance.learning.models import (
    SEED,
    accuracy_by_class,
    fit_and_save,
    with_features,
)
from verdance.operators.masking.cloud_detection import (
    REFLECTIVE,
    spectral_pixels,
    spectral_stack,
)
from verdance.scaling.staging import materialize, repartition_by_keys
from verdance.sensors import SENSORS
from verdance.sources.tables import write_table

_OVERSAMPLING_FACTOR = 1.1


def is_holdout_scene() -> Column:
    """Check whether a row's product was acquired on a day of the month divisible by 4. Whole scenes are held out
    because neighbouring pixels are highly correlated and would leak between the training and test sets.
    """
    day = F.substring(
        product_scene_id(F.col("sensor"), F.col("product_id")), -2, 2
    ).try_cast("int")
    return (day % 4).eqNullSafe(0)


def build_pixel_examples(stack: DataFrame) -> DataFrame:
    """Return each complete pixel of a stack with its ``inputs`` and, if the mask assigns a class, its ``label``.

    Features use only the reflectances common to all three sensors and derived indices, so they can share one model.
    """
    blue, red, nir, swir1 = map(F.col, ("blue", "red", "nir", "swir1"))
    derived = (blue - 0.5 * red, nir + swir1, F.try_divide(nir - swir1, nir + swir1))
    inputs = [
        F.coalesce(value, F.lit(0.0))
        for value in (*REFLECTIVE, "ndvi", "ndsi", "whiteness", *derived)
    ]
    mask_class = F.get("mask", F.col("spot"))
    label = F.when(mask_class.between(CLEAR, WATER), mask_class).alias("label")
    return spectral_pixels(stack).select(
        "product_id", "y", "x", F.array(*inputs).alias("inputs"), label
    )


def stratified_sample(examples: DataFrame, max_per_class: int) -> DataFrame:
    """Sample at most ``max_per_class`` labelled pixels per class, using a hash of the product ID and coordinates.

    Class counts are computed first to prefilter the input, so only slightly more rows than needed are shuffled.
    """
    labelled = examples.filter(F.col("label").isNotNull())
    counts = dict(labelled.groupBy("label").count().collect())
    fractions = F.lit(
        [
            _OVERSAMPLING_FACTOR * max_per_class / counts.get(label, 1)
            for label in range(len(CLASS_NAMES))
        ]
    )
    sample_key = F.xxhash64("product_id", "y", "x", F.lit(SEED)) / 2.0**64 + 0.5
    rank = F.row_number().over(Window.partitionBy("label").orderBy(sample_key))
    sampled = labelled.filter(
        sample_key <= F.get(fractions, F.col("label"))
    ).withColumn("place", rank)
    return repartition_by_keys(
        sampled.filter(F.col("place") <= max_per_class), "place"
    ).sortWithinPartitions("place", "label")


def train_cloud_classifier(
    band_tiles: DataFrame,
    scene_files: DataFrame,
    output_dir: str,
    pixels_per_class: int = 50_000,
) -> DataFrame:
    """Train a random forest and return the ``predicted_class`` of every complete pixel in the holdout scenes.

    Training uses at most ``pixels_per_class`` labelled pixels per class, regardless of the number of scenes.
    Writes the ``model`` and holdout ``accuracy`` to ``output_dir``. Without training data, predicts all pixels clear.
    """
    stack = materialize(spectral_stack(band_tiles, scene_files, SENSORS, "mask"))
    train_df = materialize(
        stratified_sample(
            build_pixel_examples(stack.filter(~is_holdout_scene())), pixels_per_class
        )
    )
    forest = RandomForestClassifier(
        numTrees=12, maxDepth=7, maxBins=64, minInstancesPerNode=20, seed=SEED
    )
    # Set the number of classes in the metadata so Spark ML does not scan all pixels to infer it.
    train_df = train_df.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": len(CLASS_NAMES)}}
    )
    model = (
        None
        if train_df.isEmpty()
        else fit_and_save(forest, train_df, f"{output_dir}/model")
    )
    predictions = materialize(
        _predict(model, build_pixel_examples(stack.filter(is_holdout_scene())))
    )
    write_table(
        accuracy_by_class(predictions, F.col("label"), F.col("predicted_class")),
        f"{output_dir}/accuracy",
    )
    return predictions.drop("label")


def predict_cloud_classes(
    band_tiles: DataFrame, scene_files: DataFrame, model_dir: str
) -> DataFrame:
    """Load a saved model and return the ``predicted_class`` of every complete pixel in the given scenes."""
    model = RandomForestClassificationModel.load(model_dir)
    return _predict(
        model,
        build_pixel_examples(spectral_stack(band_tiles, scene_files, SENSORS, "mask")),
    ).drop("label")


def _predict(
    model: RandomForestClassificationModel | None, examples: DataFrame
) -> DataFrame:
    if model is None:
        scored = examples.withColumn("prediction", F.lit(CLEAR))
    else:
        scored = (
            model.setRawPredictionCol("")
            .setProbabilityCol("")
            .transform(with_features(examples))
        )
    return scored.select(
        "product_id",
        "y",
        "x",
        F.col("prediction").cast("int").alias("predicted_class"),
        "label",
    )
