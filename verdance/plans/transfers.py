"""List object stores, copy validated scenes to the landing store, and archive landed scenes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.paths import (
    is_unsafe_path,
    join_path,
    last_segment,
    relative_to,
)
from verdance.operators.acquisition import transfers
from verdance.operators.acquisition.transfers import ARCHIVE, LANDING, SCENE_KEY
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import materialize, run_concurrently
from verdance.sensors import by_sensor
from verdance.sources.copies import (
    COPIED,
    FAILED,
    KEEP,
    REPLACE,
    SKIPPED,
    CopyLog,
    Retries,
)
from verdance.sources.manifests import VALID, read_manifests
from verdance.sources.object_store import list_objects
from verdance.sources.storage import fresh_folder, resolve_uri_prefix
from verdance.sources.tables import overwrite_partitions, write_table


def source_uri_prefix(spark: SparkSession, mirror_dir: str | None) -> Column:
    """Return the URI prefix for a row's source path: ``mirror_dir`` if set, otherwise the sensor's store scheme."""
    return (
        F.lit(resolve_uri_prefix(spark, mirror_dir))
        if mirror_dir
        else by_sensor(lambda sensor: sensor.store_scheme)
    )


def list_store(
    spark: SparkSession,
    store_root: str,
    listing_dir: str,
    prefixes: Sequence[str] = ("",),
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """Write an object listing to a new table that validation, download planning and archiving can all reuse."""
    return write_table(
        list_objects(spark, store_root, prefixes, include, exclude), listing_dir
    )


def copy_folder(
    spark: SparkSession,
    store_root: str,
    folder: str,
    target_dir: str,
    include: str | None = None,
    exclude: str | None = None,
    existing: str = KEEP,
    flatten: bool = False,
    retries: Retries = Retries(),
) -> DataFrame:
    """Copy the matching files under any ``bucket/folder`` of a store into ``target_dir``, and return their statuses.

    Subfolders are preserved unless ``flatten`` is set; on a name collision, the path that sorts last is copied.
    """
    folder = folder.strip("/")
    path = join_path(F.col("bucket_name"), F.col("object_key"))
    destination = (
        last_segment(path) if flatten else relative_to(path, F.lit(folder))
    ).alias("object_key")
    files = list_objects(spark, store_root, [folder], include, exclude).filter(
        ~is_unsafe_path(path)
    )
    plan = files.groupBy(destination).agg(
        F.max(path).alias("source_path"), _size_at_max_path(path)
    )
    source = F.concat(F.lit(resolve_uri_prefix(spark, store_root)), "source_path")
    target = F.concat(F.lit(resolve_uri_prefix(spark, target_dir)), "object_key")
    return CopyLog(spark, fresh_folder(spark, "copies"), retries).copy(
        plan, source, target, existing
    )


def download_scenes(
    objects: DataFrame,
    lists_dir: str,
    landing_dir: str,
    report_dir: str,
    sensor: str | None = None,
    run_day: date | None = None,
    mirror_dir: str | None = None,
    existing: str = REPLACE,
    flatten: bool = False,
    retries: Retries = Retries(),
) -> DataFrame:
    """Copy the files of the scenes in the ``valid`` manifests to ``<landing_dir>/<sensor>/<scene folder>/``.

    Without a sensor or run day, all manifests are processed. Files are read from each sensor's own store, or from
    ``<mirror_dir>/<bucket>/<key>``. If several sources share a destination, the path that sorts last is copied.
    ``existing`` controls how already landed files are handled; ``flatten`` omits the scene folders.

    Failed copies are retried. ``report_dir`` receives ``attempts`` (every copy attempt), ``objects`` (final status per
    object, also returned), and ``scenes`` (counts of expected, landed and complete scenes).
    """
    spark = objects.sparkSession
    manifest_lines = read_manifests(spark, lists_dir, VALID, sensor, run_day)
    destination = F.col("flat_destination" if flatten else "destination").alias(
        "destination"
    )
    files = transfers.requested_files(manifest_lines, objects).select(
        "sensor", "folder", "source_path", destination, "size_bytes"
    )
    files = materialize(files)
    source = F.concat(source_uri_prefix(spark, mirror_dir), "source_path")
    plan = (
        files.filter(F.col("destination").isNotNull())
        .groupBy(F.col("destination").alias("object_key"))
        .agg(F.max(source).alias("source"), _size_at_max_path(source))
    )
    run_id = run_day.isoformat() if run_day else "all"
    copy_log = CopyLog(
        spark, f"{report_dir}/attempts/run={run_id}/sensors={sensor or 'all'}", retries
    )
    target = F.concat(F.lit(resolve_uri_prefix(spark, landing_dir)), "object_key")
    result_columns = ("status", "n_bytes", "sha256", "error")
    outcomes = copy_log.copy(plan, F.col("source"), target, existing).withColumnRenamed(
        "object_key", "destination"
    )
    statuses = (
        lookup_join(
            files,
            outcomes.select("destination", *result_columns),
            ["destination"],
            "left",
        )
        .select("sensor", "folder", "source_path", "destination", *result_columns)
        .fillna({"status": "rejected"})
    )

    def write_report(name: str, df: DataFrame) -> None:
        overwrite_partitions(
            df.withColumn("run", F.lit(run_id)),
            f"{report_dir}/{name}",
            ["run", "sensor"],
        )

    run_concurrently(
        spark,
        partial(write_report, "objects", statuses),
        partial(write_report, "scenes", _scene_counts(manifest_lines, statuses)),
    )
    return statuses


def archive_scenes(
    objects: DataFrame, store_root: str, report_dir: str, retries: Retries = Retries()
) -> DataFrame:
    """Sync raw landed files that are new, differ in size or are newer to the archive. Archived files are never deleted.

    ``objects`` lists the ``landing`` and ``archive`` buckets of ``store_root``. Failed copies are retried.
    ``report_dir``, a new folder, receives all ``attempts``, ``objects`` (final status per object, also returned), and
    the updated archive ``listing``, which lets the next sync pick up the files that exhausted their retries.
    """
    spark = objects.sparkSession
    store_prefix = resolve_uri_prefix(objects.sparkSession, store_root)
    plan = materialize(transfers.plan_archive(objects))
    is_skipped = F.col("sync_action") == "skip"
    source, target = (
        F.concat(F.lit(f"{store_prefix}{bucket}/"), "object_key")
        for bucket in (LANDING, ARCHIVE)
    )
    outcomes = CopyLog(spark, f"{report_dir}/attempts", retries).copy(
        plan.filter(~is_skipped), source, target
    )
    listing = transfers.upsert_archive_listing(
        objects, outcomes.filter(F.col("status") == COPIED)
    )
    skipped = plan.filter(is_skipped).withColumn("status", F.lit(SKIPPED))
    statuses, _ = run_concurrently(
        spark,
        partial(
            write_table,
            outcomes.unionByName(skipped, allowMissingColumns=True),
            f"{report_dir}/objects",
        ),
        partial(write_table, listing, f"{report_dir}/listing"),
    )
    return statuses


def _size_at_max_path(path: Column) -> Column:
    return F.max_by("size_bytes", path).alias("size_bytes")


def _scene_counts(manifest_lines: DataFrame, statuses: DataFrame) -> DataFrame:
    status = F.col("status")
    landed = statuses.groupBy(
        "sensor", last_segment(F.col("folder")).alias("scene_folder")
    ).agg(
        F.bool_or(status.isin(COPIED, SKIPPED)).alias("has_file"),
        F.bool_or(status == FAILED).alias("lacks_file"),
    )
    return (
        transfers.requested_scenes(manifest_lines)
        .join(landed, list(SCENE_KEY), "left")
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n_expected"),
            F.count_if("has_file").alias("n_landed"),
            F.count_if(F.col("has_file") & ~F.col("lacks_file")).alias("n_complete"),
        )
    )
