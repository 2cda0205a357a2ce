"""Classify scene files by path. Sensor-specific expressions require a ``sensor`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.functions.paths import last_segment
from verdance.functions.text import ends_with_any, map_lookup
from verdance.sensors import L7, L8, SENTINEL, Sensor, by_sensor

# File name patterns for provider metadata and for processing outputs in a scene folder.
MTL_SUFFIX = "_MTL.txt"
SENTINEL_PRODUCT_XML = "INSPIRE.xml"
SENTINEL_TILE_XML = "MTD_TL.xml"
INTERMEDIATE_SUFFIXES = (
    "img",
    "img.aux.xml",
    "EVI.tif",
    "wgs84.tif",
    "wgs84_masked.tif",
)
GRANULE_NAME_MARKER = "wgs84_masked_tiled"


def normalize_band_name(band: Column) -> Column:
    """Map legacy Landsat-7 band names to their current names, leaving other names unchanged."""
    return F.coalesce(
        F.when(F.col("sensor") == L7.name, map_lookup(band, L7.legacy_names)), band
    )


def parse_band_name(relative_path: Column, sentinel_geotiffs: bool = False) -> Column:
    """Extract the band name as it appears in the file name, or null if the file is not a required band.

    With ``sentinel_geotiffs``, also accept Sentinel-2 GeoTIFFs that follow the Landsat naming convention.
    """

    def extract_band(sensor: Sensor) -> Column:
        band_pattern = "|".join(
            name for band in sensor.required_bands for name in sensor.spellings(band)
        )
        geotiff_band = F.regexp_extract(relative_path, rf"_({band_pattern})\.TIF\z", 1)
        if sensor is not SENTINEL:
            return geotiff_band
        jp2_band = F.regexp_extract(
            relative_path, rf"\AGRANULE/[^/]+/IMG_DATA/[^/]*_({band_pattern})\.jp2\z", 1
        )
        return F.concat(jp2_band, geotiff_band) if sentinel_geotiffs else jp2_band

    return F.nullif(by_sensor(extract_band), F.lit(""))


def is_required_metadata(folder: Column, relative_path: Column) -> Column:
    """Return whether a file is the metadata file required for its scene to be complete."""
    conditions = {
        L7.name: relative_path == F.concat(last_segment(folder), F.lit(MTL_SUFFIX)),
        L8.name: relative_path.endswith(MTL_SUFFIX),
        SENTINEL.name: relative_path == SENTINEL_PRODUCT_XML,
    }
    return by_sensor(lambda sensor: conditions[sensor.name])


def is_skipped_on_download(path: Column) -> Column:
    """Return whether a file is a preview or sidecar that is excluded from downloads."""
    return by_sensor(lambda sensor: ends_with_any(path, sensor.skipped_suffixes))


def is_granule(path: Column) -> Column:
    """Return whether a file is a finished granule or one of its sidecars."""
    return last_segment(path).contains(GRANULE_NAME_MARKER)


def is_intermediate(path: Column) -> Column:
    """Return whether a file is an intermediate processing output."""
    return ends_with_any(path, INTERMEDIATE_SUFFIXES)
