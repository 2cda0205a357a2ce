"""Plan and reconcile file transfers to the landing store and the archive.

Both stores use the key layout ``<sensor>/<scene folder>/<relative path>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import file_roles
from verdance.functions.paths import (
    drop_leading_segments,
    is_unsafe_path,
    join_path,
    last_segment,
    segment_at,
    segment_count,
)
from verdance.functions.text import matches_fully
from verdance.operators.acquisition.folders import listed_folders, join_folder_objects
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import materialize
from verdance.sensors import L7, SENSORS, SENTINEL, by_sensor

LANDING, ARCHIVE = "landing", "archive"
SCENE_KEY = ("sensor", "scene_folder")


def requested_files(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the source files of the listed scenes, each with a ``destination`` in its scene folder and a
    ``flat_destination`` directly under the sensor prefix. Both are null for an unsafe path.
    """
    files = join_folder_objects(listed_folders(lines, "sensor").drop("url"), objects)
    path = F.col("path")
    destination = join_path(
        F.col("sensor"), last_segment(F.col("folder")), F.col("relative_path")
    )
    return files.filter(~file_roles.is_skipped_on_download(path)).select(
        "sensor",
        "folder",
        path.alias("source_path"),
        "size_bytes",
        F.when(~is_unsafe_path(path), destination).alias("destination"),
        F.when(
            ~is_unsafe_path(path), join_path(F.col("sensor"), last_segment(path))
        ).alias("flat_destination"),
    )


def source_files(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``sensor``, ``source_path`` and ``size_bytes`` for each ``object_key`` expected for the listed scenes.

    Sources that share a key are deduplicated by keeping the lexicographically greatest path.
    """
    files = requested_files(lines, objects).filter(F.col("destination").isNotNull())
    max_source = F.max(F.struct("source_path", "sensor", "size_bytes")).alias("source")
    return (
        files.groupBy(F.col("destination").alias("object_key"))
        .agg(max_source)
        .select("object_key", "source.*")
    )


def with_copy_status(sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Add ``is_landed`` and ``is_archived`` to :func:`source_files`: true if that bucket has a copy of equal size."""
    sizes = sources.join(
        _pivot_sizes_by_bucket(objects).hint("merge"), "object_key", "left"
    )
    flag_buckets = {"is_landed": LANDING, "is_archived": ARCHIVE}
    status_cols = (
        F.col(bucket).eqNullSafe(F.col("size_bytes")).alias(name)
        for name, bucket in flag_buckets.items()
    )
    return sizes.select(*sources.columns, *status_cols)


def parse_scene_key() -> dict[str, Column]:
    """Return expressions that extract ``sensor`` and ``scene_folder`` from the leading segments of ``object_key``."""
    return {
        name: segment_at(F.col("object_key"), index)
        for index, name in enumerate(SCENE_KEY)
    }


def requested_scenes(lines: DataFrame) -> DataFrame:
    """Return the distinct scene folders listed in the manifests."""
    folders = listed_folders(lines, "sensor")
    return folders.select(
        "sensor", last_segment(F.col("folder")).alias("scene_folder")
    ).distinct()


def landed_files(objects: DataFrame) -> DataFrame:
    """Return the distinct landing objects under a scene folder of a known sensor."""
    key = F.col("object_key")
    files = (
        _filter_by_bucket(objects, LANDING)
        .select("object_key", "size_bytes")
        .distinct()
    )
    key_parts = {**parse_scene_key(), "relative_path": drop_leading_segments(key, 2)}
    is_known_sensor = F.col("sensor").isin([sensor.name for sensor in SENSORS])
    return files.withColumns(key_parts).filter(
        is_known_sensor & F.col("relative_path").isNotNull()
    )


def plan_transfers(
    lines: DataFrame, objects: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Assign each requested file an action: ``copy``, ``skip`` (already landed) or ``reject`` (unsafe path).

    ``flat_clash`` flags files whose flat destination collides with another file's.
    """
    is_safe = F.col("destination").isNotNull()
    files = materialize(requested_files(lines, objects))
    destination_counts = (
        files.filter(is_safe)
        .groupBy("flat_destination")
        .agg(F.count("*").alias("n_sharing"))
    )
    planned = lookup_join(
        files,
        destination_counts.filter(F.col("n_sharing") > 1),
        ["flat_destination"],
        "left",
    )
    action = F.when(~is_safe, "reject")
    if not overwrite:
        planned = _with_landed_size(planned, objects)
        action = action.when(F.col("landed_bytes").isNotNull(), "skip")
    return planned.select(
        *files.columns,
        action.otherwise("copy").alias("plan_action"),
        F.col("n_sharing").isNotNull().alias("flat_clash"),
    )


def reconcile_downloads(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Compare requested with landed files. A scene is ``complete``, ``incomplete``, ``absent`` or ``unrequested``."""
    expected = _with_landed_size(
        requested_files(lines, objects).filter(F.col("destination").isNotNull()),
        objects,
    )
    files = expected.select(
        "sensor",
        last_segment(F.col("folder")).alias("scene_folder"),
        "size_bytes",
        "landed_bytes",
    )
    requested = requested_scenes(lines).withColumn("is_requested", F.lit(True))
    landed = landed_files(objects).select(*SCENE_KEY, F.lit(True).alias("is_landed"))
    combined = files.unionByName(requested, allowMissingColumns=True).unionByName(
        landed, allowMissingColumns=True
    )
    n_missing = F.count("size_bytes") - F.count("landed_bytes")
    n_wrong_size = F.count_if(F.col("size_bytes") != F.col("landed_bytes"))
    status = (
        F.when(F.count("is_requested") == 0, "unrequested")
        .when(F.count("is_landed") == 0, "absent")
        .when(n_missing + n_wrong_size > 0, "incomplete")
        .otherwise("complete")
    )
    return combined.groupBy(*SCENE_KEY).agg(
        F.count("size_bytes").alias("n_expected"),
        n_missing.alias("n_missing"),
        n_wrong_size.alias("n_wrong_size"),
        status.alias("status"),
    )


def classify_landed_files(
    objects: DataFrame, sentinel_geotiffs: bool = False
) -> DataFrame:
    """Label each landed file with its scene and ``file_role``, plus a normalized ``band`` and ``stack`` for band files.

    If a Landsat-7 scene has any modern thermal file name, its legacy band names are ignored. With
    ``sentinel_geotiffs``, a Sentinel-2 scene may also be a flat folder of GeoTIFF bands and its granule XML.
    """
    files = landed_files(objects)
    path, band = F.col("relative_path"), F.col("band")
    modern_scenes = (
        files.filter((F.col("sensor") == L7.name) & path.endswith("VCID_1.TIF"))
        .select(*SCENE_KEY)
        .distinct()
    )
    parsed_files = (
        lookup_join(
            files, modern_scenes.withColumn("is_modern", F.lit(True)), SCENE_KEY, "left"
        )
        .withColumn("written", file_roles.parse_band_name(path, sentinel_geotiffs))
        .withColumn("band", file_roles.normalize_band_name(F.col("written")))
    )
    is_sentinel_metadata = (path == file_roles.SENTINEL_PRODUCT_XML) | matches_fully(
        path, r"GRANULE/[^/]+/[^/]*\.xml"
    )
    if sentinel_geotiffs:
        is_sentinel_metadata |= path == file_roles.SENTINEL_TILE_XML
    is_metadata = by_sensor(
        lambda s: (
            is_sentinel_metadata
            if s is SENTINEL
            else path.endswith(file_roles.MTL_SUFFIX)
        )
    )
    role = (
        F.when(file_roles.is_granule(path), "granule")
        .when(file_roles.is_intermediate(path), "intermediate")
        .when(
            band.isNotNull()
            & (F.col("is_modern").isNull() | (band == F.col("written"))),
            "band",
        )
        .when(is_metadata, "metadata")
        .otherwise("other")
    )
    stack = by_sensor(
        lambda s: F.when(band.isin(*s.thermal_bands), "thermal").when(
            band.isin(*s.stack_bands), "reflective"
        )
    )
    is_band = F.col("file_role") == "band"
    return parsed_files.withColumn("file_role", role).select(
        "object_key",
        *SCENE_KEY,
        "file_role",
        F.when(is_band, band).alias("band"),
        F.when(is_band, stack).alias("stack"),
    )


def plan_archive(objects: DataFrame) -> DataFrame:
    """Compare each raw landed file with its archive copy and mark it ``new``, ``resized``, ``newer`` or ``skip``."""
    key = F.col("object_key")
    is_output = file_roles.is_intermediate(key) | file_roles.is_granule(key)
    is_raw = (segment_count(key) >= 3) & ~is_unsafe_path(key) & ~is_output

    def max_in_bucket(bucket: str, column: str) -> Column:
        return F.max(F.when(F.col("bucket_name") == bucket, F.col(column)))

    size = max_in_bucket(LANDING, "size_bytes")
    modified_at = max_in_bucket(LANDING, "modified_at")
    action = (
        F.when(max_in_bucket(ARCHIVE, "size_bytes").isNull(), "new")
        .when(size != max_in_bucket(ARCHIVE, "size_bytes"), "resized")
        .when(modified_at > max_in_bucket(ARCHIVE, "modified_at"), "newer")
        .otherwise("skip")
    )
    return (
        _filter_by_bucket(objects, LANDING, ARCHIVE)
        .filter(is_raw)
        .groupBy("object_key")
        .agg(
            size.alias("size_bytes"),
            modified_at.alias("modified_at"),
            action.alias("sync_action"),
        )
        .filter(F.col("size_bytes").isNotNull())
    )


def upsert_archive_listing(objects: DataFrame, copied: DataFrame) -> DataFrame:
    """Upsert the ``copied`` rows of an archive plan into the archive listing, matching on ``object_key``."""
    columns = ("object_key", "size_bytes", "modified_at")
    unchanged = (
        _filter_by_bucket(objects, ARCHIVE)
        .select(*columns)
        .distinct()
        .join(copied, "object_key", "left_anti")
    )
    return unchanged.union(copied.select(*columns)).select(
        F.lit(ARCHIVE).alias("bucket_name"), *columns
    )


def summarize_archived_scenes(sources: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the archived files and bytes per scene folder, and the :func:`source_files` that are missing from the
    archive or differ in size (``n_lacking``).

    ``can_be_cleared`` marks landed copies that are safe to delete: all source and landed files are archived in full.
    """
    source_size = F.col("size_bytes")
    landed_size = F.col(LANDING)
    archived_size = F.col(ARCHIVE)
    files = sources.select("object_key", source_size).join(
        _pivot_sizes_by_bucket(objects), "object_key", "full"
    )
    n_missing = F.count_if(
        source_size.isNotNull() & ~source_size.eqNullSafe(archived_size)
    )
    return (
        files.withColumns(parse_scene_key())
        .groupBy(*SCENE_KEY)
        .agg(
            F.count(archived_size).alias("n_archived"),
            F.coalesce(F.sum(archived_size), F.lit(0)).alias("n_bytes"),
            n_missing.alias("n_lacking"),
            (
                (n_missing == 0)
                & F.bool_and(
                    landed_size.isNull() | landed_size.eqNullSafe(archived_size)
                )
            ).alias("can_be_cleared"),
        )
    )


def _pivot_sizes_by_bucket(objects: DataFrame) -> DataFrame:
    """Pivot to one row per object key, with a size column named after each of the two buckets."""
    bucket = F.col("bucket_name")
    size = F.col("size_bytes")
    size_cols = (
        F.max(F.when(bucket == name, size)).alias(name) for name in (LANDING, ARCHIVE)
    )
    return (
        _filter_by_bucket(objects, LANDING, ARCHIVE)
        .groupBy("object_key")
        .agg(*size_cols)
    )


def _filter_by_bucket(objects: DataFrame, *bucket_names: str) -> DataFrame:
    return objects.filter(F.col("bucket_name").isin(*bucket_names))


def _with_landed_size(files: DataFrame, objects: DataFrame) -> DataFrame:
    landed = _filter_by_bucket(objects, LANDING).select(
        F.col("object_key").alias("destination"),
        F.col("size_bytes").alias("landed_bytes"),
    )
    return lookup_join(files, landed.distinct(), ["destination"], "left")
