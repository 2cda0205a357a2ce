"""Queries that preprocess, publish and composite granules on the shared grid."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.grids import OVERVIEW_FACTORS
from verdance.operators.analysis import (
    composites,
    granules,
    map_tiles,
    monitoring,
    zonal,
)
from verdance.operators.analysis.granules import BLOCK_TABLE_OPTIONS
from verdance.plans import publishing, web_map
from verdance.queries.scenes import RUN_DAY
from verdance.sensors import L7
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import (
    read_input,
    read_inputs,
    overwrite_partitions,
    write_table,
)

SUMMER_2020 = (date(2020, 6, 1), date(2020, 9, 1))
SUMMER_2021 = (date(2021, 6, 1), date(2021, 9, 1))


def geoprocess_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each granule as a range-masked, tiled GeoTIFF with overviews and statistics, and return its metadata."""
    return publishing.geoprocess_granules(
        read_input(spark, data_dir, "evi_tiles"), fresh_folder(spark, "geoprocessed")
    )


def publish_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each granule to the run date's monthly directory and register it in a copy of the catalogue."""
    output_dir = fresh_folder(spark, "published")
    publishing.add_to_catalogue(
        read_input(spark, data_dir, "published_granules"), f"{output_dir}/catalogue"
    )
    tiles = read_input(spark, data_dir, "evi_tiles")
    return publishing.publish_granules(
        tiles, RUN_DAY, f"{output_dir}/tiles", f"{output_dir}/catalogue"
    )


def granule_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, min, max, mean and standard deviation of valid pixels per granule.

    Granules with no valid pixels are omitted. No files are written.
    """
    return granules.statistics(_tiles(spark, data_dir))


def retile_granules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write granules as 512x512 blocks along with their extents, and return a checksum per block."""
    output_dir = fresh_folder(spark, "blocks")
    tiles = _tiles(spark, data_dir)
    extents = write_table(granules.granule_extents(tiles), f"{output_dir}/extents")
    blocks = granules.retile(granules.mask_invalid_values(tiles), extents)
    return granules.block_checksums(
        write_table(blocks, f"{output_dir}/blocks", **BLOCK_TABLE_OPTIONS)
    )


def build_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each granule's overview pyramid as tiles partitioned by level, and return the valid cells."""
    tiles = _tiles(spark, data_dir)
    levels = granules.build_pyramid(
        granules.retile(
            granules.mask_invalid_values(tiles), granules.granule_extents(tiles)
        ),
        OVERVIEW_FACTORS,
    )
    stored_levels = write_table(
        levels, fresh_folder(spark, "pyramid"), ["factor"], **BLOCK_TABLE_OPTIONS
    )
    return granules.explode_pyramid(stored_levels)


def mosaic_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the summer 2021 mosaic as tiles and return the latest valid value per pixel."""
    mosaic = composites.latest_mosaic(
        _tiles(spark, data_dir).filter(composites.is_captured_in(SUMMER_2021))
    )
    return composites.explode_mosaic(write_table(mosaic, fresh_folder(spark, "mosaic")))


def mosaic_map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest mosaic of all sensors as Web Mercator tiles for zoom levels 0-13, and return their pixels."""
    tiles = read_input(spark, data_dir, "evi_tiles").drop("arrived_at")
    return map_tiles.explode_map_tiles(
        web_map.publish_map_tiles(tiles, fresh_folder(spark, "web-map"))
    )


def monthly_composites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly max and median composites as tiles partitioned by month, and return their pixels."""
    monthly_tiles = composites.monthly_composites(_tiles(spark, data_dir))
    stored_tiles = overwrite_partitions(
        monthly_tiles, fresh_folder(spark, "composites"), ["year_month"]
    )
    return composites.explode_tiles(stored_tiles, composites.COMPOSITE_LAYERS)


def fill_granule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill scan-line gaps in Landsat-7 granules up to three pixels deep, and return the gap pixels."""
    return granules.fill_gaps(
        _tiles(spark, data_dir).filter(F.col("sensor") == L7.name)
    )


def evi_change_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect per-pixel vegetation gain and loss between the summers of 2020 and 2021."""
    return composites.change_map(_tiles(spark, data_dir), SUMMER_2020, SUMMER_2021)


def pixel_evi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the EVI slope per year for each pixel observed on at least ten dates."""
    return composites.pixel_trends(_tiles(spark, data_dir))


def country_monthly_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean EVI and valid pixel count per country and month."""
    return zonal.country_monthly_statistics(
        *read_inputs(spark, data_dir, "evi_tiles", "countries")
    )


def approx_evi_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate EVI quantiles per sensor and month, for colour scales and drift checks."""
    return monitoring.approximate_quantiles(_tiles(spark, data_dir))


def approx_observed_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pixels observed cloud-free, per month and year to date."""
    return monitoring.approximate_coverage(_tiles(spark, data_dir))


def harmonize_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit linear regressions that calibrate Landsat-7 and Sentinel-2 EVI to Landsat-8."""
    return monitoring.harmonize_sensors(_tiles(spark, data_dir))


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return granules.distinct_complete_tiles(
        read_input(spark, data_dir, "evi_tiles").drop("arrived_at")
    )
