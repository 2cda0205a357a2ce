"""Queries that derive reflectance, angles and EVI from raw band files and tiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.imagery import angles, bands, calibration, inventory, vegetation
from verdance.plans import band_files
from verdance.scaling.staging import materialize
from verdance.sensors import LANDSAT, SENTINEL, Sensor
from verdance.sources import geotiff, landsat_metadata, sentinel_metadata
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import (
    SCHEMAS,
    read_input,
    read_inputs,
    read_table,
    write_table,
)


def decode_band_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode GeoTIFF band files into non-zero pixels with map coordinates. Corrupt files are quarantined."""
    files = geotiff.select_band_files(_read_scene_files(spark, data_dir))
    return geotiff.explode_band_pixels(
        band_files.decode_band_files(files, fresh_folder(spark, "decoded-bands"))
    )


def evi_files_from_band_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cloud-masked EVI GeoTIFF for each scene with band files, then read it back and return a summary."""
    return band_files.write_evi_files(
        _read_scene_files(spark, data_dir), fresh_folder(spark, "evi-files")
    )


def parse_landsat_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the MTL calibration table. Files missing gains or sun angles are reported separately."""
    output_dir = fresh_folder(spark, "calibration")
    metadata = _read_mtl(spark, data_dir)
    write_table(
        landsat_metadata.find_incomplete_metadata(metadata), f"{output_dir}/incomplete"
    )
    return write_table(
        landsat_metadata.build_calibration_table(metadata), f"{output_dir}/bands"
    )


def parse_sentinel_angle_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sun and view angles at each grid node. Malformed XML is quarantined."""
    documents = materialize(
        sentinel_metadata.read_tile_xml(_read_scene_files(spark, data_dir))
    )
    malformed = documents.filter(F.col("grids").isNull()).select(
        "product_id", F.lit("malformed_xml").alias("reason")
    )
    write_table(malformed, fresh_folder(spark, "xml-quarantine"))
    return sentinel_metadata.angle_nodes(documents)


def audit_band_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing bands, missing or corrupt tiles, and fill pixels per product and stack band."""
    return inventory.audit_tiles(_tiles(spark, data_dir))


def stack_landsat_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digital numbers (DNs) of the reflective and thermal bands for each Landsat pixel."""
    return bands.stack_band_pixels(
        _tiles(spark, data_dir), {**bands.LANDSAT_REFLECTIVE, **bands.LANDSAT_THERMAL}
    )


def stack_sentinel_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digital numbers (DNs) of all 13 Sentinel-2 bands for each 20 m pixel."""
    return bands.stack_band_pixels(_tiles(spark, data_dir), bands.SENTINEL_BANDS)


def landsat_sun_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solar zenith and azimuth for each Landsat pixel."""
    return angles.landsat_sun_angles(
        _red_stack(spark, data_dir, *LANDSAT), _read_mtl(spark, data_dir)
    )


def landsat_view_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the view zenith and azimuth for each Landsat pixel from its distance to the swath centre line."""
    corners = read_table(
        spark, f"{data_dir}/swath_corners.parquet", SCHEMAS["swath_corners"]
    )
    return angles.landsat_view_angles(
        materialize(_red_stack(spark, data_dir, *LANDSAT)),
        _read_mtl(spark, data_dir),
        corners,
    )


def sentinel_pixel_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sun and view angles for each Sentinel-2 pixel from the coarse grids in the tile XML."""
    documents = materialize(
        sentinel_metadata.read_tile_xml(_read_scene_files(spark, data_dir)).filter(
            F.col("grids").isNotNull()
        )
    )
    nodes = sentinel_metadata.angle_nodes(documents)
    return angles.sentinel_pixel_angles(
        _red_stack(spark, data_dir, SENTINEL), documents.select("product_id"), nodes
    )


def saturation_mask(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Landsat pixels that are saturated in at least one visible band."""
    return calibration.saturated_pixels(
        *read_inputs(spark, data_dir, "band_tiles", "scene_files")
    )


def toa_reflectance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-of-atmosphere reflectance for each Landsat pixel and report products that fail calibration."""
    tiles = _tiles(spark, data_dir)
    coefficients = calibration.Calibration(
        _read_scene_files(spark, data_dir), bands.LANDSAT_REFLECTIVE
    )
    write_table(coefficients.failures(tiles), fresh_folder(spark, "uncalibrated"))
    return calibration.toa_reflectance(tiles, coefficients)


def toa_reflectance_by_local_sun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Landsat top-of-atmosphere reflectance using per-pixel sun angles."""
    return calibration.toa_reflectance_by_local_sun(
        *read_inputs(spark, data_dir, "band_tiles", "scene_files")
    )


def brightness_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the radiance and brightness temperature of both thermal bands for each Landsat pixel."""
    return calibration.brightness_temperature(
        *read_inputs(spark, data_dir, "band_tiles", "scene_files")
    )


def masked_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the supplied class mask and return each pixel's EVI or the reason it was excluded."""
    return vegetation.masked_evi(_evi_stack(spark, data_dir))


def reproject_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject each scene's valid EVI values onto the common grid, recording the source pixel of each."""
    return vegetation.reprojected_evi(_evi_stack(spark, data_dir))


def _tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "band_tiles")


def _read_scene_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "scene_files")


def _read_mtl(spark: SparkSession, data_dir: str) -> DataFrame:
    return landsat_metadata.read_mtl(_read_scene_files(spark, data_dir))


def _red_stack(spark: SparkSession, data_dir: str, *sensors: Sensor) -> DataFrame:
    return bands.stack_tiles(
        _tiles(spark, data_dir), bands.layers_for_roles("red", sensors=sensors)
    )


def _evi_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = bands.layers_for_roles(*vegetation.EVI_ROLES)
    return calibration.calibrated_stack(
        _tiles(spark, data_dir), _read_scene_files(spark, data_dir), layers
    )
