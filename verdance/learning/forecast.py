"""Forecast each field's EVI one month ahead."""

from __future__ import annotations

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.learning.models import SEED, fit_and_save, with_features
from verdance.learning.profiles import MONTHS_PER_YEAR
from verdance.scaling.staging import materialize_and_measure

_MISSING_VALUE = -2.0


def build_forecast_examples(monthly: DataFrame) -> DataFrame:
    """Build an example for each month that follows an observed one, using only seasonal and lag features."""
    month_index = F.year("month") * MONTHS_PER_YEAR + F.month("month")

    def lag_evi(n_months: int) -> Column:
        return F.first("evi").over(
            Window.partitionBy("field_id")
            .orderBy(month_index)
            .rangeBetween(-n_months, -n_months)
        )

    season = F.pmod(
        F.month("month")
        - F.when(F.col("is_southern"), MONTHS_PER_YEAR // 2 + 1).otherwise(1),
        F.lit(MONTHS_PER_YEAR),
    )
    previous_evi = lag_evi(1)
    lag_features = (
        previous_evi - lag_evi(2),
        lag_evi(3),
        lag_evi(MONTHS_PER_YEAR) - lag_evi(MONTHS_PER_YEAR + 1),
    )
    inputs = F.array(
        season.cast("double"),
        previous_evi,
        *(F.coalesce(value, F.lit(_MISSING_VALUE)) for value in lag_features),
    )
    examples = monthly.select(
        "field_id",
        "month",
        previous_evi.alias("previous_evi"),
        F.col("evi").alias("actual_evi"),
        inputs.alias("inputs"),
    )
    return examples.filter(F.col("previous_evi").isNotNull())


def backtest_forecast(monthly: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Train on month-over-month EVI changes before ``year``, then forecast each month of that year.

    Writes the ``model`` to ``output_dir``. Without training data, the forecast is the previous month's value.
    """
    is_training = F.year("month") < year
    examples, metrics = materialize_and_measure(
        build_forecast_examples(monthly), n_training=F.count_if(is_training)
    )
    test_df = examples.filter(F.year("month") == year)
    if metrics["n_training"]:
        train_df = examples.filter(is_training).withColumn(
            "label", F.col("actual_evi") - F.col("previous_evi")
        )
        forest = RandomForestRegressor(
            numTrees=20,
            maxDepth=7,
            minInstancesPerNode=5,
            featureSubsetStrategy="0.8",
            seed=SEED,
        )
        scored = fit_and_save(forest, train_df, f"{output_dir}/model").transform(
            with_features(test_df)
        )
    else:
        scored = test_df.withColumn("prediction", F.lit(0.0))
    forecast = F.least(
        F.greatest(F.col("previous_evi") + F.col("prediction"), F.lit(0.0)), F.lit(1.0)
    )
    year_month = month_key(F.col("month")).alias("year_month")
    return scored.select(
        "field_id",
        year_month,
        "previous_evi",
        "actual_evi",
        forecast.alias("forecast_evi"),
    )
