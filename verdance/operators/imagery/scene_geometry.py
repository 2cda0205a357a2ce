"""Per-scene georeferencing, sun angles and viewing geometry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.functions.solar import subsolar_point, sun_direction
from verdance.operators.imagery import angles
from verdance.operators.imagery.bands import GEOREFERENCE
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import LANDSAT, SENTINEL, Sensor
from verdance.sources.landsat_metadata import read_mtl
from verdance.sources.sentinel_metadata import angle_nodes, read_tile_xml
from verdance.sources.tables import empty_table

_METADATA_GEOMETRY_DDL = """
    product_id string, sun_zenith double, sun_azimuth double, view_zenith double, view_azimuth double,
    sun_lon double, sun_lat double"""


def scene_geometry(
    stack: DataFrame, scene_files: DataFrame, sensors: Sequence[Sensor]
) -> DataFrame:
    """Return each product's georeference, sun angles, and ``swath`` (Landsat) or mean viewing angles (Sentinel-2).

    If the metadata has no sun position above the horizon, it is computed from the scene's location and acquisition
    time. ``finding`` is then ``sun_from_time``, or ``no_sun_position`` if the time is also unknown, in which case
    shadows cannot be projected.
    """
    metadata_angles = empty_table(stack.sparkSession, _METADATA_GEOMETRY_DDL)
    if any(sensor in LANDSAT for sensor in sensors):
        landsat_angles = angles.landsat_scene_sun_angles(
            angles.add_subsolar_point(read_mtl(scene_files)), "sun_lon", "sun_lat"
        )
        metadata_angles = metadata_angles.unionByName(
            landsat_angles, allowMissingColumns=True
        )
    if SENTINEL in sensors:
        sentinel_angles = angles.sentinel_scene_angles(
            angle_nodes(read_tile_xml(scene_files))
        )
        metadata_angles = metadata_angles.unionByName(
            sentinel_angles, allowMissingColumns=True
        )
    scenes = angles.scene_centres(stack).join(metadata_angles, "product_id", "left")
    if SENTINEL in sensors:
        scenes = _fill_subsolar_point_from_product_id(scenes)

    zenith, azimuth = sun_direction(*map(F.col, ("lon", "lat", "sun_lon", "sun_lat")))
    has_valid_sun_angles = (
        (F.col("sun_zenith") < 90) & F.isnotnull("sun_azimuth")
    ).eqNullSafe(True)
    with_sun_angles = with_columns_no_pushdown(
        scenes,
        sun_zenith=F.when(has_valid_sun_angles, F.col("sun_zenith")).otherwise(zenith),
        sun_azimuth=F.when(has_valid_sun_angles, F.col("sun_azimuth")).otherwise(
            azimuth
        ),
        finding=F.when(
            ~has_valid_sun_angles,
            F.when(F.isnull("sun_lon"), "no_sun_position").otherwise("sun_from_time"),
        ),
    )
    swath = F.when(
        F.col("sensor") != SENTINEL.name, angles.estimate_landsat_swath()
    ).alias("swath")
    angle_columns = ("sun_zenith", "sun_azimuth", "view_zenith", "view_azimuth")
    return with_sun_angles.select(
        "product_id", *GEOREFERENCE, *angle_columns, swath, "finding"
    )


def _fill_subsolar_point_from_product_id(scenes: DataFrame) -> DataFrame:
    """Fill null ``sun_lon`` and ``sun_lat`` using the sensing time parsed from the Sentinel-2 product ID."""
    raw_time = F.get(F.split("product_id", "_"), 2)
    iso_time = F.regexp_replace(
        raw_time, r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)\z", "$1-$2-$3 $4:$5:$6"
    )
    with_time = with_columns_no_pushdown(
        scenes, time=F.when(iso_time != raw_time, iso_time).try_cast("timestamp_ntz")
    )
    day = F.to_date("time")
    sun_lon, sun_lat = subsolar_point(
        day, F.timestamp_diff("SECOND", day.cast("timestamp_ntz"), "time")
    )
    return with_columns_no_pushdown(
        with_time,
        sun_lon=F.coalesce("sun_lon", sun_lon),
        sun_lat=F.coalesce("sun_lat", sun_lat),
    )
