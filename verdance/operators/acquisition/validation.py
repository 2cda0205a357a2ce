"""Validate manifests and check that the scenes they list are complete in the object store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.file_roles import (
    is_required_metadata,
    normalize_band_name,
    parse_band_name,
)
from verdance.functions.keys import evi_file_name, product_id_from_folder
from verdance.functions.paths import drop_leading_segments, url_to_folder, segment_at
from verdance.functions.text import NUMBER_PATTERN, matches_fully, trim_whitespace
from verdance.operators.acquisition.folders import listed_folders, join_folder_objects
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import with_columns_no_pushdown, materialize
from verdance.sensors import SENSORS, by_sensor

METADATA = "metadata"
PRODUCT_NAME_PARTS = 7

_REQUIREMENTS = sorted(
    {METADATA, *(band for sensor in SENSORS for band in sensor.required_bands)}
)


def match_required_files(
    folders: DataFrame,
    objects: DataFrame,
    sentinel_geotiffs: bool = False,
    listed_once: bool = False,
) -> DataFrame:
    """Return the objects under each sensor's folders with the requirement each satisfies.

    The requirement is stored in ``need``: a band name, ``metadata`` or null.
    """
    relative_path = F.col("relative_path")
    folder_objects = join_folder_objects(folders, objects, listed_once)
    files = with_columns_no_pushdown(
        folder_objects, band=parse_band_name(relative_path, sentinel_geotiffs)
    )
    metadata = F.when(is_required_metadata(F.col("folder"), relative_path), METADATA)
    return files.withColumn(
        "need", F.coalesce(normalize_band_name(F.col("band")), metadata)
    ).drop("band")


def validate_folders(
    lines: DataFrame,
    objects: DataFrame,
    sentinel_geotiffs: bool = False,
    listed_once: bool = False,
) -> DataFrame:
    """Check that each distinct folder of each run has its metadata and exactly one file per required band.

    ``reason`` is the first of ``no_objects``, ``missing_band``, ``repeated_band`` and ``no_metadata`` that applies.
    """
    run_folders = materialize(listed_folders(lines, "run_day", "sensor"))
    # One flag per requirement allows a hash aggregate; collecting them as a set would sort all files by folder.
    requirement_aggs = (
        F.when(F.bool_or(F.col("need") == name), name) for name in _REQUIREMENTS
    )
    folder_stats = (
        match_required_files(
            run_folders.select("sensor", "folder").distinct(),
            objects,
            sentinel_geotiffs,
            listed_once,
        )
        .groupBy("sensor", "folder")
        .agg(
            F.array_compact(F.array(*requirement_aggs)).alias("needs"),
            F.count("*").alias("n_files"),
            F.sum("size_bytes").alias("n_bytes"),
            F.count_if(F.col("need") != METADATA).alias("n_band_files"),
        )
    )
    satisfied = F.col("needs")
    required = by_sensor(lambda sensor: F.lit(sorted(sensor.required_bands)))
    missing = F.coalesce(F.array_except(required, satisfied), required)
    reason = (
        F.when(satisfied.isNull(), "no_objects")
        .when(F.size(missing) > 0, "missing_band")
        .when(F.col("n_band_files") > F.size(required), "repeated_band")
        .when(~F.array_contains(satisfied, METADATA), "no_metadata")
    )
    return run_folders.join(folder_stats, ["sensor", "folder"], "left").select(
        "run_day",
        "sensor",
        "folder",
        "url",
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("n_files", "n_bytes", "n_band_files")
        ),
        F.array_join(missing, ",").alias("missing_bands"),
        reason.alias("reason"),
        reason.isNull().alias("is_valid"),
    )


def validate_cloud_cover_lines(lines: DataFrame) -> DataFrame:
    """Check that each distinct line has the format ``url,cloud_cover``.

    ``list_ok`` is true if every line for the same run day and sensor is valid.
    """
    distinct_lines = lines.groupBy(
        "run_day", "sensor", F.coalesce("line_text", F.lit("")).alias("line_text")
    ).agg(F.count("*").alias("n_lines"))
    fields = F.split("line_text", ",")
    is_number = matches_fully(
        trim_whitespace(F.get(fields, 1)),
        f"{NUMBER_PATTERN}|[+-]?(?i:nan|inf|infinity)",
    )
    reason = F.when(F.size(fields) != 2, "field_count").when(~is_number, "not_numeric")
    validated = distinct_lines.withColumns(
        {"reason": reason, "line_ok": reason.isNull()}
    )
    manifest_status = validated.groupBy("run_day", "sensor").agg(
        F.bool_and("line_ok").alias("list_ok")
    )
    return lookup_join(validated, manifest_status, ["run_day", "sensor"])


def resolve_urls(lines: DataFrame) -> DataFrame:
    """Parse each distinct URL into bucket, prefix, product id and output name, or set a rejection ``reason``."""
    url = F.col("url")
    folder = F.col("folder")
    product_id = F.col("product_id")
    urls = (
        lines.select("sensor", trim_whitespace(F.col("line_text")).alias("url"))
        .filter(url != "")
        .distinct()
        .withColumn("folder", url_to_folder(url))
        .withColumn("product_id", product_id_from_folder(folder))
    )
    has_bad_scheme = by_sensor(
        lambda sensor: sensor.urls_need_scheme and ~url.startswith(sensor.store_scheme)
    )
    reason = (
        F.when(has_bad_scheme, "bad_scheme")
        .when(folder.isNull() | ~folder.contains("/"), "no_prefix")
        .when(F.size(F.split(product_id, "_")) != PRODUCT_NAME_PARTS, "bad_product")
    )
    parts = {
        "bucket_name": segment_at(folder, 0),
        "key_prefix": drop_leading_segments(folder, 1),
        "product_id": product_id,
        "granule_name": evi_file_name(F.col("sensor"), product_id),
    }
    parsed_cols = (
        F.when(F.col("reason").isNull(), part).alias(name)
        for name, part in parts.items()
    )
    return urls.withColumn("reason", reason).select(
        "sensor", "url", "reason", *parsed_cols
    )


def build_run_report(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Count lines, folders, objects and bytes per run day, stage and sensor, with subtotals under sensor ``all``."""
    folder = F.col("folder")
    line_counts = materialize(
        lines.groupBy(
            "run_day",
            "stage",
            "sensor",
            url_to_folder(F.col("line_text")).alias("folder"),
        ).agg(F.count("*").alias("n_lines"))
    )
    folder_stats = (
        join_folder_objects(
            line_counts.filter(folder.isNotNull()).select("folder").distinct(), objects
        )
        .groupBy("folder")
        .agg(F.count("*").alias("n_objects"), F.sum("size_bytes").alias("n_bytes"))
    )
    first_day = F.min("run_day").over(Window.partitionBy("folder", "stage", "sensor"))

    def sum_or_zero(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0))

    run_keys = ["run_day", "stage"]
    return (
        line_counts.join(folder_stats, "folder", "left")
        .withColumn("is_new", F.col("run_day") == first_day)
        .groupingSets([[*run_keys, "sensor"], run_keys], *run_keys, "sensor")
        .agg(
            sum_or_zero("n_lines").alias("n_lines"),
            sum_or_zero(F.when(folder.isNull(), F.col("n_lines"))).alias("n_blank"),
            F.count(folder).alias("n_folders"),
            F.count_if(folder.isNotNull() & F.col("is_new")).alias("n_new"),
            F.count_if(folder.isNotNull() & F.col("n_objects").isNull()).alias(
                "n_empty"
            ),
            sum_or_zero("n_objects").alias("n_objects"),
            sum_or_zero("n_bytes").alias("n_bytes"),
        )
        .fillna({"sensor": "all"})
    )
