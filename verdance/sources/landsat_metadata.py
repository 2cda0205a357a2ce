"""Parse Landsat metadata (MTL) files: ``KEY = value`` lines with gains, limits and sun angles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.file_roles import MTL_SUFFIX
from verdance.functions.keys import product_sensor
from verdance.functions.text import (
    parse_iso_date,
    matches_fully,
    parse_number,
    trim_whitespace,
)
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import by_sensor

_BAND_CALIBRATION_FIELDS = (
    "radiance_mult",
    "radiance_add",
    "reflectance_mult",
    "reflectance_add",
    "quantize_cal_max",
    "k1_constant",
    "k2_constant",
)
_TIME_PATTERN = r"([01][0-9]|2[0-3]):([0-5][0-9]):((?:[0-5][0-9]|60)(?:\.[0-9]*)?)Z?"


def select_mtl_files(scene_files_df: DataFrame) -> DataFrame:
    """Return the distinct ``product_id`` and ``file_text`` pairs of the MTL files."""
    is_mtl = (F.col("file_name") == F.concat("product_id", F.lit(MTL_SUFFIX))) & F.col(
        "file_text"
    ).isNotNull()
    return scene_files_df.filter(is_mtl).select("product_id", "file_text").distinct()


def read_mtl(scene_files_df: DataFrame) -> DataFrame:
    """Parse MTL files into ``product_id``, ``sensor`` and parallel ``keys`` and ``values`` arrays for :func:`mtl_text`."""
    lines = F.filter(F.split("file_text", r"[\r\n]+"), lambda line: line.contains("="))
    mtl_df = with_columns_no_pushdown(
        select_mtl_files(scene_files_df), lines=lines
    ).drop("file_text")
    return with_columns_no_pushdown(
        mtl_df,
        sensor=product_sensor(F.col("product_id")),
        keys=F.transform(
            "lines", lambda line: trim_whitespace(F.substring_index(line, "=", 1))
        ),
        values=F.transform(
            "lines", lambda line: F.substr(line, F.instr(line, "=") + 1)
        ),
    ).drop("lines")


def mtl_text(key: Column | str) -> Column:
    """Return the first value for a key without its enclosing quotes, or null if the key is missing."""
    value = F.get("values", (F.array_position("keys", key) - 1).cast("int"))
    return F.regexp_replace(trim_whitespace(value), r'(?s)\A"(.*)"\z', "$1")


def mtl_number(key: Column | str) -> Column:
    """Return a key's value as a number, or null if it is missing or not numeric."""
    return parse_number(mtl_text(key))


def mtl_band_number(key_prefix: str, band: Column) -> Column:
    """Return the numeric value of a per-band key, such as ``RADIANCE_MULT`` for band ``B6_VCID_1``."""
    return mtl_number(F.concat(F.lit(f"{key_prefix}_BAND_"), F.substr(band, F.lit(2))))


def acquisition_date() -> Column:
    """Return the scene's acquisition date."""
    return parse_iso_date(mtl_text("DATE_ACQUIRED"))


def centre_time_seconds() -> Column:
    """Return the scene centre time in seconds since midnight UTC."""
    time_text = mtl_text("SCENE_CENTER_TIME")
    hours, minutes, seconds = (
        F.regexp_extract(time_text, _TIME_PATTERN, group).try_cast("double")
        for group in (1, 2, 3)
    )
    return F.when(
        matches_fully(time_text, _TIME_PATTERN), hours * 3600 + minutes * 60 + seconds
    )


def build_calibration_table(metadata_df: DataFrame) -> DataFrame:
    """Return one row of calibration values per product and band listed in its MTL, without applying defaults."""

    def build_band_calibration(band: Column) -> Column:
        values = {
            name: mtl_band_number(name.upper(), band)
            for name in _BAND_CALIBRATION_FIELDS
        }
        values["quantize_cal_max"] = values["quantize_cal_max"].try_cast("int")
        return F.struct(
            band.alias("band"), *(value.alias(name) for name, value in values.items())
        )

    band_names = F.transform(
        "keys",
        lambda key: F.concat(F.lit("B"), F.regexp_extract(key, r"_BAND_(.+)\z", 1)),
    )
    scene_columns = dict(
        sun_elevation=mtl_number("SUN_ELEVATION"),
        sun_azimuth=mtl_number("SUN_AZIMUTH"),
        earth_sun_distance=mtl_number("EARTH_SUN_DISTANCE"),
        date_acquired=acquisition_date(),
    )
    bands = F.transform(
        F.array_remove(F.array_distinct(band_names), "B"), build_band_calibration
    )
    return with_columns_no_pushdown(metadata_df, bands=bands, **scene_columns).select(
        "product_id", F.inline("bands"), *scene_columns
    )


def find_incomplete_metadata(metadata_df: DataFrame) -> DataFrame:
    """Return the products whose MTL is missing a sun angle, or a gain and offset pair for any stack band."""

    def is_missing_gains(band: Column) -> Column:
        gain_offset_sums = (
            mtl_band_number(f"{quantity}_MULT", band)
            + mtl_band_number(f"{quantity}_ADD", band)
            for quantity in ("RADIANCE", "REFLECTANCE")
        )
        return F.coalesce(*gain_offset_sums).isNull()

    checks = dict(
        bands_without_gains=F.filter(
            by_sensor(lambda sensor: F.lit(list(sensor.stack_bands))), is_missing_gains
        ),
        lacks_sun_angles=mtl_number("SUN_ELEVATION").isNull()
        | mtl_number("SUN_AZIMUTH").isNull(),
    )
    checked_df = with_columns_no_pushdown(metadata_df, **checks).select(
        "product_id", *checks
    )
    return checked_df.filter(
        (F.size("bands_without_gains") > 0) | F.col("lacks_sun_angles")
    )
