"""Queries that train and save a model, then return its predictions on unseen data."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from verdance.learning import cloud_classes, crop_types, forecast, seasons
from verdance.learning.profiles import with_hemisphere, build_yearly_profiles
from verdance.operators.analysis.composites import is_captured_in
from verdance.operators.analysis.field_series import field_values, monthly_mean_evi
from verdance.operators.analysis.zonal import store_field_boxes
from verdance.operators.spatial.shapes import live_fields
from verdance.operators.spatial.spatial_join import BoxIndex
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_inputs

YEAR = 2021


def learn_cloud_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each pixel's class in the held-out scenes, using a model trained on the other scenes' cloud masks."""
    scene_inputs = read_inputs(spark, data_dir, "band_tiles", "scene_files")
    return cloud_classes.train_cloud_classifier(
        *scene_inputs, fresh_folder(spark, "cloud-classes")
    )


def learn_crop_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the 2021 crop type of each unlabelled or held-out field, using a model trained on the other fields."""
    evi_tiles, field_shapes = read_inputs(spark, data_dir, "evi_tiles", "field_shapes")
    field_index = store_field_boxes(live_fields(field_shapes))
    profiles = with_hemisphere(
        _build_year_profiles(evi_tiles, field_index), field_index
    )
    profiles_with_crop = profiles.join(
        field_shapes.select("field_id", "crop"), "field_id"
    )
    return crop_types.train_crop_classifier(
        profiles_with_crop, fresh_folder(spark, "crop-types")
    )


def cluster_field_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fields into eight clusters by their 2021 seasonal EVI profile."""
    evi_tiles, field_shapes = read_inputs(spark, data_dir, "evi_tiles", "field_shapes")
    profiles = _build_year_profiles(
        evi_tiles, store_field_boxes(live_fields(field_shapes))
    )
    return seasons.cluster_seasons(profiles, fresh_folder(spark, "season-clusters"))


def forecast_field_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest one-month-ahead EVI forecasts per field over 2021, returning predicted and actual values."""
    evi_tiles, field_shapes = read_inputs(spark, data_dir, "evi_tiles", "field_shapes")
    field_index = store_field_boxes(live_fields(field_shapes))
    monthly_evi = with_hemisphere(
        monthly_mean_evi(field_values(evi_tiles, field_index)), field_index
    )
    return forecast.backtest_forecast(
        monthly_evi, YEAR, fresh_folder(spark, "forecast")
    )


def _build_year_profiles(evi_tiles: DataFrame, field_index: BoxIndex) -> DataFrame:
    year_tiles = evi_tiles.filter(
        is_captured_in((date(YEAR, 1, 1), date(YEAR + 1, 1, 1)))
    )
    return build_yearly_profiles(
        monthly_mean_evi(field_values(year_tiles, field_index)), YEAR
    )
