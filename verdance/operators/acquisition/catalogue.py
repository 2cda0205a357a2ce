"""Publication status lookups and data quality checks for the map server's catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.functions.keys import SCENE_ID_PATTERN, day_key, parse_published_scene_id
from verdance.functions.paths import parent
from verdance.functions.text import matches_fully
from verdance.scaling.lookup import lookup_join

PUBLISHED_SINCE = date(2018, 1, 1)
FILES_PER_GRANULE = 3
FOLDER_FILE_LIMIT = 8000


def published_scenes(catalogue: DataFrame, since: date = PUBLISHED_SINCE) -> DataFrame:
    """Return the distinct ``scene_id`` of granules captured on or after ``since``, ignoring null locations."""
    recent = catalogue.filter(
        (F.col("capture_date") >= since) & F.col("file_location").isNotNull()
    )
    return recent.select(
        parse_published_scene_id(F.col("file_location")).alias("scene_id")
    ).distinct()


def filter_catalogue_by_scenes(catalogue: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return the catalogue rows whose ``scene_id`` is in ``scenes``.

    When ``scenes`` is small, non-matching rows are neither shuffled nor materialized.
    """
    keyed = catalogue.withColumn(
        "scene_id", parse_published_scene_id(F.col("file_location"))
    )
    return lookup_join(
        keyed, scenes.select("scene_id").distinct(), ["scene_id"], "left_semi"
    ).drop("scene_id")


def filter_unpublished(
    scenes: DataFrame, catalogue: DataFrame, since: date = PUBLISHED_SINCE
) -> DataFrame:
    """Return the rows whose ``scene_id`` is not published. This anti-join makes daily runs incremental."""
    return lookup_join(
        scenes, published_scenes(catalogue, since), ["scene_id"], "left_anti"
    ).select(*scenes.columns)


def with_published_flag(
    scenes: DataFrame, catalogue: DataFrame, since: date = PUBLISHED_SINCE
) -> DataFrame:
    """Add ``is_published`` based on a snapshot of the catalogue at call time."""
    published = published_scenes(catalogue, since).withColumn(
        "is_published", F.lit(True)
    )
    flagged = lookup_join(scenes, published, ["scene_id"], "left")
    return flagged.select(
        *scenes.columns, F.col("is_published").isNotNull().alias("is_published")
    )


def audit_catalogue(catalogue: DataFrame, index_entries: DataFrame) -> DataFrame:
    """Check each distinct catalogue row for issues affecting scene selection. ``finding`` is the first, or ``ok``."""
    location = F.col("file_location")
    capture_date = F.col("capture_date")
    scene_id = F.col("scene_id")
    parsed_id = parse_published_scene_id(location)
    distinct_rows = (
        catalogue.groupBy("file_location", "capture_date")
        .agg(F.count("*").alias("n_rows"))
        .withColumn(
            "scene_id", F.when(matches_fully(parsed_id, SCENE_ID_PATTERN), parsed_id)
        )
    )
    scene_locations = catalogue.filter(location.isNotNull()).select(
        parsed_id.alias("scene_id"), "file_location"
    )
    scene_flags = (
        scene_locations.unionByName(
            index_entries.select("scene_id"), allowMissingColumns=True
        )
        .groupBy("scene_id")
        .agg(
            F.bool_or(location.isNull()).alias("is_indexed"),
            (F.min(location) < F.max(location)).alias("is_twice"),
        )
        .filter(F.col("is_twice").isNotNull())
    )
    finding = (
        F.when(location.isNull(), "no_location")
        .when(scene_id.isNull(), "bad_name")
        .when(capture_date.isNull(), "no_date")
        .when(day_key(capture_date) != F.substring(scene_id, -8, 8), "wrong_date")
        .when(~F.col("is_indexed"), "not_indexed")
        .when(F.col("is_twice"), "published_twice")
        .otherwise("ok")
    )
    return lookup_join(distinct_rows, scene_flags, ["scene_id"], "left").select(
        *distinct_rows.columns, finding.alias("finding")
    )


def summarize_folder_usage(
    catalogue: DataFrame, file_limit: int = FOLDER_FILE_LIMIT
) -> DataFrame:
    """Aggregate granules, files and capture dates per folder, flagging folders large enough to slow the map server."""
    granules = catalogue.groupBy("file_location").agg(
        F.min("capture_date").alias("first_capture"),
        F.max("capture_date").alias("last_capture"),
    )
    n_files = F.count("*") * FILES_PER_GRANULE
    return (
        granules.filter(F.col("file_location").contains("/"))
        .groupBy(parent(F.col("file_location")).alias("directory_path"))
        .agg(
            F.count("*").alias("n_granules"),
            n_files.alias("n_files"),
            (n_files >= file_limit).alias("over_limit"),
            F.min("first_capture").alias("first_capture"),
            F.max("last_capture").alias("last_capture"),
        )
    )
