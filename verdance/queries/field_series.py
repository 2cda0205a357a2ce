"""Zonal statistics and time series queries for active fields."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.operators.analysis import field_series, zonal
from verdance.operators.imagery.bands import layers_for_roles, stack_tiles
from verdance.operators.spatial.shapes import live_fields
from verdance.operators.spatial.spatial_join import BoxIndex
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input, overwrite_partitions

STATUS_DAY = date(2021, 8, 1)


def field_cloud_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cloud and shadow coverage per field and raw scene."""
    masks = stack_tiles(
        read_input(spark, data_dir, "band_tiles"), layers_for_roles("mask")
    )
    return zonal.field_cloud_cover(masks, _fields(spark, data_dir))


def field_evi_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute EVI statistics per field and granule, and write them partitioned by capture month."""
    field_tiles = zonal.join_tiles_to_fields(
        read_input(spark, data_dir, "evi_tiles"), _fields(spark, data_dir)
    )
    series = zonal.field_statistics(field_tiles).withColumn(
        "capture_month", month_key(F.col("capture_date"))
    )
    return overwrite_partitions(
        series, fresh_folder(spark, "field-series"), ["capture_month"]
    ).drop("capture_month")


def field_weekly_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each field's EVI observations to a weekly series anchored on Mondays."""
    return field_series.interpolate_weekly(
        field_series.daily_mean_evi(_load_field_values(spark, data_dir))
    )


def field_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak EVI, growing season and time-integrated EVI per field and year."""
    return field_series.season_metrics(
        field_series.daily_mean_evi(_load_field_values(spark, data_dir))
    )


def field_evi_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies by comparing each field's monthly mean EVI with the same month in prior years."""
    return field_series.flag_anomalies(
        field_series.monthly_mean_evi(_load_field_values(spark, data_dir))
    )


def field_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each field's latest cloud-free EVI and staleness status as of 1 August 2021."""
    return field_series.latest_status(
        read_input(spark, data_dir, "evi_tiles"), _fields(spark, data_dir), STATUS_DAY
    )


def field_productivity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify field pixels by whether their EVI averages more than 10% below or above the field mean over time."""
    field_tiles = zonal.join_tiles_to_fields(
        read_input(spark, data_dir, "evi_tiles"), _fields(spark, data_dir)
    )
    return zonal.productivity_zones(field_tiles, margin=0.1)


def _fields(spark: SparkSession, data_dir: str) -> BoxIndex:
    return zonal.store_field_boxes(
        live_fields(read_input(spark, data_dir, "field_shapes"))
    )


def _load_field_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return field_series.field_values(
        read_input(spark, data_dir, "evi_tiles"), _fields(spark, data_dir)
    )
