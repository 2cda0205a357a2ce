"""Join keys and identifiers that link index rows, products and published files to a scene."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.functions.paths import last_segment
from verdance.sensors import SENSORS, SENTINEL, by_sensor

SCENE_ID_LENGTH = 16
SCENE_ID_PATTERN = "l[78][0-9]{14}|s2T[0-9]{2}[A-Z]{3}[0-9]{8}"

# File name suffixes for the EVI file on the scene's native grid and for the granule read by the map server.
EVI_FILE_SUFFIX = "T000000_EVI.tif"
GRANULE_SUFFIX = "T000000_EVI_wgs84_masked_tiled.tif"


def day_key(day: Column) -> Column:
    """Format a date as ``YYYYMMDD``."""
    return F.date_format(day, "yyyyMMdd")


def month_key(day: Column) -> Column:
    """Format a date as ``YYYYMM``."""
    return F.date_format(day, "yyyyMM")


def parse_sensing_month(text: Column) -> Column:
    """Extract the sensing month from a product name or URL as a ``YYYYMM`` integer, or 0 if there is no match."""
    month = F.regexp_extract(text, r"_((?:19|20)[0-9]{2}(?:0[1-9]|1[0-2]))[0-9]{2}", 1)
    return F.coalesce(month.try_cast("int"), F.lit(0))


def wrs_cell_id(path: Column, row: Column) -> Column:
    """Concatenate the WRS path and row, each zero-padded to three digits; null if either is outside 0-999."""
    padded_parts = [F.lpad(part.cast("string"), 3, "0") for part in (path, row)]
    return F.when(path.between(0, 999) & row.between(0, 999), F.concat(*padded_parts))


def scene_id(cell_id: Column, sensing_day: Column) -> Column:
    """Build a scene id from the row's sensor, grid cell and sensing day. Reprocessed products share the same id."""
    return F.concat(
        by_sensor(lambda sensor: sensor.scene_prefix), cell_id, day_key(sensing_day)
    )


def scene_id_month(scene: Column) -> Column:
    """Extract the sensing month from a scene id's date suffix, in the format of :func:`parse_sensing_month`."""
    return parse_sensing_month(F.concat(F.lit("_"), F.substring(scene, -8, 8)))


def parse_published_scene_id(file_location: Column) -> Column:
    """Extract the scene id prefix from a published file's name."""
    return F.substring(last_segment(file_location), 1, SCENE_ID_LENGTH)


def product_id_from_folder(folder: Column) -> Column:
    """Extract the product id from a scene folder path."""
    return F.regexp_replace(last_segment(folder), r"\.SAFE\z", "")


def product_sensor(product_id: Column) -> Column:
    """Infer the sensor name from a product id's prefix."""
    return F.coalesce(
        *(F.when(product_id.startswith(s.product_prefix), s.name) for s in SENSORS)
    )


def product_scene_id(sensor: Column, product_id: Column) -> Column:
    """Derive the scene id from the underscore-separated parts of a product id."""
    parts = F.split(product_id, "_")
    sentinel_id = F.concat(
        F.lit("s2"), F.get(parts, 5), F.substring(F.get(parts, 2), 1, 8)
    )
    return F.when(sensor == SENTINEL.name, sentinel_id).otherwise(
        F.concat(sensor, F.get(parts, 2), F.get(parts, 3))
    )


def evi_file_name(sensor: Column, product_id: Column) -> Column:
    """Return the name of a product's native-grid EVI file."""
    return F.concat(product_scene_id(sensor, product_id), F.lit(EVI_FILE_SUFFIX))


def granule_file_name(sensor: Column, product_id: Column) -> Column:
    """Return the file name of a product's published granule."""
    return F.concat(product_scene_id(sensor, product_id), F.lit(GRANULE_SUFFIX))
