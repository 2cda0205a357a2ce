"""Normalize the three scene indexes into a single table of entries.

An *entry* is an index row with a URL, a grid cell and a sensing day. A URL can be listed many times; its *current*
entry is the latest listing, with ties broken by lowest cloud cover and then lowest scene id.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.keys import scene_id, wrs_cell_id
from verdance.functions.text import parse_date_prefix, null_if_empty
from verdance.sensors import L7, L8, sensor_named

L7_SPACECRAFT = "LANDSAT_7"
BBOX_COLUMNS = ("north", "south", "west", "east")

SCENE_STATE_SCHEMA = """
    sensor string, url string, scene_id string, cloud_cover double,
    first_listed_at timestamp_ntz, last_listed_at timestamp_ntz"""


def union_indexes(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Normalize the indexes, keyed by sensor name, to a common schema and union them.

    Invalid rows carry a rejection ``reason`` and their ``original`` columns as JSON.
    """
    return reduce(
        DataFrame.union,
        (_normalize_index(name, index) for name, index in indexes.items()),
    )


def filter_valid_entries(index_rows: DataFrame) -> DataFrame:
    """Keep the rows from :func:`union_indexes` that have no rejection reason."""
    return index_rows.filter(F.col("reason").isNull()).drop("reason", "original")


def scene_entries(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Return the valid entries of the indexes, keyed by sensor name. Supports streaming DataFrames."""
    return filter_valid_entries(union_indexes(indexes))


def current_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate to the current entry per sensor and URL, keeping ``cloud_cover``, ``scene_id`` and ``columns``."""
    current = entries.groupBy("sensor", "url").agg(
        _current_entry_agg(F.col("listed_at"), *columns).alias("current")
    )
    return current.select(
        "sensor",
        "url",
        *(f"current.{name}" for name in ("cloud_cover", "scene_id", *columns)),
    )


def to_scene_states(entries: DataFrame) -> DataFrame:
    """Convert entries to :data:`SCENE_STATE_SCHEMA`, with one row per sensor and URL."""
    listed_at = F.col("listed_at")
    return merge_scene_states(
        entries.withColumns({"first_listed_at": listed_at, "last_listed_at": listed_at})
    )


def merge_scene_states(*states: DataFrame) -> DataFrame:
    """Merge scene states into one row per sensor and URL. The merge is order-independent and idempotent."""
    merged = (
        reduce(DataFrame.unionByName, states)
        .groupBy("sensor", "url")
        .agg(
            _current_entry_agg(F.col("last_listed_at")).alias("current"),
            F.min("first_listed_at").alias("first_listed_at"),
            F.max("last_listed_at").alias("last_listed_at"),
        )
    )
    return merged.select(
        "sensor",
        "url",
        "current.scene_id",
        "current.cloud_cover",
        "first_listed_at",
        "last_listed_at",
    )


def _current_entry_agg(listed_at: Column, *columns: str) -> Column:
    latest_first = F.timestamp_diff(
        "MICROSECOND", listed_at, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.min(
        F.struct(
            latest_first,
            F.col("cloud_cover").isNull(),
            "cloud_cover",
            "scene_id",
            *columns,
        )
    )


def _normalize_index(sensor_name: str, index: DataFrame) -> DataFrame:
    sensor = sensor_named(sensor_name)
    url, size, bbox = (
        F.col("base_url"),
        F.col("total_size"),
        ("north_lat", "south_lat", "west_lon", "east_lon"),
    )
    cell = wrs_cell_id(F.col("wrs_path"), F.col("wrs_row"))
    generation_day = F.lit(None)
    spacecraft_matches = F.lit(True)
    if sensor is L7:
        day = F.to_date("sensing_time")
        spacecraft_matches = F.col("spacecraft_id").eqNullSafe(L7_SPACECRAFT)
    elif sensor is L8:
        day = parse_date_prefix(F.col("acquisition_date"))
        url, size, bbox = (
            F.col("download_url"),
            F.lit(None),
            ("max_lat", "min_lat", "min_lon", "max_lon"),
        )
    else:
        day = parse_date_prefix(F.col("sensing_time"))
        generation_day = parse_date_prefix(F.col("generation_time"))
        cell = null_if_empty(F.col("mgrs_tile"))
    rows = index.select(
        F.lit(sensor.name).alias("sensor"),
        url.alias("url"),
        cell.alias("cell_id"),
        day.alias("sensing_day"),
        generation_day.cast("date").alias("generation_day"),
        *(
            F.nanvl(src, F.lit(None)).alias(dst)
            for src, dst in zip(("cloud_cover", *bbox), ("cloud_cover", *BBOX_COLUMNS))
        ),
        size.cast("bigint").alias("size_bytes"),
        "listed_at",
        spacecraft_matches.alias("is_own"),
        F.struct(*index.columns).alias("original"),
    )
    reason = (
        F.when(~F.col("is_own"), "other_spacecraft")
        .when(null_if_empty(F.col("url")).isNull(), "no_url")
        .when(F.col("cell_id").isNull(), "no_cell")
        .when(F.col("sensing_day").isNull(), "no_sensing_day")
    )
    scene = scene_id(F.col("cell_id"), F.col("sensing_day")).alias("scene_id")
    detail_cols = (
        "generation_day",
        "cloud_cover",
        *BBOX_COLUMNS,
        "size_bytes",
        "listed_at",
    )
    rejection_cols = (
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.to_json("original")).alias("original"),
    )
    return rows.select(
        "sensor", "url", "cell_id", "sensing_day", scene, *detail_cols, *rejection_cols
    )
