"""Split the selected scenes into valid and invalid, based on whether they are complete in the object store."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition.folders import listed_folders
from verdance.operators.acquisition.validation import validate_folders
from verdance.plans.transfers import source_uri_prefix
from verdance.scaling.staging import materialize
from verdance.sensors import get_sensors
from verdance.sources.manifests import (
    INVALID,
    SELECTED,
    VALID,
    read_manifests,
    build_sensor_runs,
    write_manifests,
)
from verdance.sources.object_store import list_objects_in_folders
from verdance.sources.tables import SCHEMAS, overwrite_partitions


def list_selected_folders(
    spark: SparkSession,
    lists_dir: str,
    listing_dir: str,
    sensor: str | None = None,
    run_day: date | None = None,
    mirror_dir: str | None = None,
) -> DataFrame:
    """List only the folders in the ``selected`` manifests, then write and return the result as the run's listing.

    Folders are looked up in each sensor's own store, or in ``<mirror_dir>/<bucket>``. Validation and download
    both reuse the listing, which avoids a full scan of any provider's archive.
    """
    folders = listed_folders(
        read_manifests(spark, lists_dir, SELECTED, sensor, run_day), "sensor"
    )
    objects = list_objects_in_folders(
        materialize(folders), source_uri_prefix(spark, mirror_dir)
    )
    # Add an all-null placeholder row so the run's partition is overwritten even if no objects are found.
    listing = objects.unionByName(spark.range(1).drop("id"), allowMissingColumns=True)
    overwrite_partitions(
        listing.withColumn("run", F.lit(_listing_name(sensor, run_day))),
        listing_dir,
        ["run"],
    )
    return read_run_listing(spark, listing_dir, sensor, run_day)


def read_run_listing(
    spark: SparkSession,
    listing_dir: str,
    sensor: str | None = None,
    run_day: date | None = None,
) -> DataFrame:
    """Read the listing written by :func:`list_selected_folders` for the same sensor and run day."""
    listing = spark.read.schema(SCHEMAS["store_objects"]).parquet(
        f"{listing_dir}/run={_listing_name(sensor, run_day)}"
    )
    return listing.filter(F.isnotnull("object_key"))


def validate_scenes(
    objects: DataFrame,
    lists_dir: str,
    sensor: str | None = None,
    run_day: date | None = None,
    sentinel_geotiffs: bool = False,
    listed_once: bool = False,
) -> DataFrame:
    """Check the ``selected`` manifests against a store listing, and write a ``valid`` and an ``invalid`` manifest for each.

    Without a sensor or run day, all manifests are checked. With ``sentinel_geotiffs``, Sentinel-2 bands may also be
    GeoTIFF files. Set ``listed_once`` if the listing has no duplicate objects. Returns the validation result per folder.
    """
    spark = objects.sparkSession
    sensor_names = [sensor_spec.name for sensor_spec in get_sensors(sensor)]
    manifest_lines = read_manifests(spark, lists_dir, SELECTED, sensor, run_day)
    results = materialize(
        validate_folders(manifest_lines, objects, sentinel_geotiffs, listed_once)
    )
    runs = (
        build_sensor_runs(spark, sensor_names, run_day)
        if run_day
        else results.select("sensor", "run_day").distinct()
    )
    write_manifests(
        results.withColumns(
            {
                "stage": F.when(F.col("is_valid"), VALID).otherwise(INVALID),
                "line_text": F.col("url"),
            }
        ),
        lists_dir,
        even_if_empty=runs.withColumn("stage", F.explode(F.lit([VALID, INVALID]))),
    )
    return results.drop("url")


def validate_from_store(
    spark: SparkSession,
    lists_dir: str,
    listing_dir: str,
    sensor: str | None = None,
    run_day: date | None = None,
    mirror_dir: str | None = None,
    sentinel_geotiffs: bool = False,
) -> DataFrame:
    """Build a listing with :func:`list_selected_folders`, then run :func:`validate_scenes` against it."""
    objects = list_selected_folders(
        spark, lists_dir, listing_dir, sensor, run_day, mirror_dir
    )
    return validate_scenes(
        objects, lists_dir, sensor, run_day, sentinel_geotiffs, listed_once=True
    )


def _listing_name(sensor: str | None, run_day: date | None) -> str:
    return f"{sensor or 'all'}-{run_day or 'all'}"
