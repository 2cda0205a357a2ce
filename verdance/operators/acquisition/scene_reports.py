"""Scene availability reports: best scenes, substitutes, revisit gaps, reprocessing and publication backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions.keys import month_key
from verdance.operators.acquisition.catalogue import (
    PUBLISHED_SINCE,
    with_published_flag,
)
from verdance.operators.acquisition.scenes import BBOX_COLUMNS, current_entries
from verdance.operators.acquisition.selection import with_grid_system
from verdance.operators.spatial.coverage import CELL_KEY
from verdance.operators.spatial.spatial_join import BoxIndex
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import materialize
from verdance.sensors import L8, SENTINEL

MAX_USABLE_CLOUD_COVER = 60.0


def best_scene_per_field(entries: DataFrame, field_cells: DataFrame) -> DataFrame:
    """Return the least cloudy product across all sensors for each field and sensing month, latest first on ties.

    Candidates are aggregated per cell, then per ``patch`` (fields that share the same cells), and only then joined
    back to the fields.
    """
    candidates = current_entries(entries, "cell_id", "sensing_day").filter(
        F.col("cloud_cover").between(0, 100)
    )
    sort_key = F.struct(
        "cloud_cover", -F.unix_date("sensing_day"), "url", "sensor", "sensing_day"
    )
    by_cell = (
        with_grid_system(candidates)
        .groupBy(*CELL_KEY, month_key(F.col("sensing_day")).alias("year_month"))
        .agg(F.count("*").alias("n_candidates"), F.min(sort_key).alias("best"))
    )
    fields = materialize(field_cells.withColumn("patch", F.to_json("cells")))
    by_patch = (
        lookup_join(
            fields.select("patch", "cells")
            .distinct()
            .select("patch", F.inline("cells")),
            by_cell,
            CELL_KEY,
        )
        .groupBy("patch", "year_month")
        .agg(F.sum("n_candidates").alias("n_candidates"), F.min("best").alias("best"))
    )
    month = F.struct(
        "year_month",
        "n_candidates",
        "best.sensor",
        "best.url",
        "best.sensing_day",
        "best.cloud_cover",
    )
    months_by_patch = by_patch.groupBy("patch").agg(
        F.collect_list(month).alias("months")
    )
    return lookup_join(fields.drop("cells"), months_by_patch, ["patch"]).select(
        "field_id", F.inline("months")
    )


def substitute_cloudy_scenes(
    entries: DataFrame, cloud_limit: float = MAX_USABLE_CLOUD_COVER, max_days: int = 8
) -> DataFrame:
    """Match each Landsat-8 product above the cloud limit to the usable Sentinel-2 product nearest in time whose
    bounding box intersects its own. Products are deduplicated by ``view`` (day and bounding box) before the join.
    """
    sensor = F.col("sensor")
    cloud_cover = F.col("cloud_cover")
    day = F.col("view.day")
    view = F.struct(F.unix_date("sensing_day").alias("day"), *BBOX_COLUMNS).alias(
        "view"
    )
    is_cloudy = (sensor == L8.name) & (cloud_cover > cloud_limit)
    is_usable = (sensor == SENTINEL.name) & cloud_cover.between(0, cloud_limit)
    current = current_entries(entries, "sensing_day", *BBOX_COLUMNS).filter(
        is_cloudy | is_usable
    )
    current = materialize(current.select("sensor", "url", "cloud_cover", view))

    def time_bucket(epoch_day: Column) -> Column:
        return F.floor(epoch_day / (2 * max_days + 1))

    cloudy = current.filter(is_cloudy).select("url", "view")
    candidate_buckets = F.explode(
        F.sequence(time_bucket(day - max_days), time_bucket(day + max_days))
    )
    cloudy_views = (
        cloudy.select("view").distinct().withColumn("period", candidate_buckets)
    )
    usable_views = (
        current.filter(is_usable)
        .groupBy("view")
        .agg(
            F.count("*").alias("n_urls"),
            F.min(F.struct("cloud_cover", "url")).alias("clearest"),
        )
        .withColumn("period", time_bucket(day))
    )
    days_later = (F.col("b.view.day") - F.col("a.view.day")).alias("days_later")
    matches = (
        BoxIndex(_with_bounds(cloudy_views))
        .join(BoxIndex(_with_bounds(usable_views)), on=["period"])
        .select("a.view", days_later, "b.n_urls", "b.clearest")
        .filter(F.abs("days_later") <= max_days)
        .distinct()
        .groupBy("view")
        .agg(
            F.sum("n_urls").alias("n_substitutes"),
            F.min(F.struct(F.abs("days_later"), "clearest", "days_later")).alias(
                "nearest"
            ),
        )
    )
    return lookup_join(cloudy, matches, ["view"], "left").select(
        "url",
        F.coalesce("n_substitutes", F.lit(0)).alias("n_substitutes"),
        F.col("nearest.clearest.url").alias("substitute_url"),
        "nearest.days_later",
    )


def revisit_gaps(
    entries: DataFrame, cloud_limit: float = MAX_USABLE_CLOUD_COVER
) -> DataFrame:
    """Summarize the gaps, in days, between usable scenes for each sensor and cell.

    Each window partition has at most one row per calendar day, which bounds the sort.
    """
    day = F.col("sensing_day")
    usable = current_entries(entries, "cell_id", "sensing_day").filter(
        F.col("cloud_cover").between(0, cloud_limit)
    )
    next_day = F.lead(day).over(Window.partitionBy("sensor", "cell_id").orderBy(day))
    days = (
        usable.select("sensor", "cell_id", day)
        .distinct()
        .withColumn("gap", F.datediff(next_day, day))
    )
    longest_first = F.when(F.col("gap").isNotNull(), F.struct(-F.col("gap"), day))
    return days.groupBy("sensor", "cell_id").agg(
        F.count("*").cast("int").alias("n_days"),
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        F.max("gap").alias("longest_gap"),
        F.min_by(day, longest_first).alias("gap_start"),
        F.median("gap").alias("median_gap"),
    )


def reprocessed_scenes(entries: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return scenes listed under multiple URLs. Once one version is published, daily runs skip the later ones."""
    first_listings = entries.groupBy("scene_id", "url").agg(
        F.min("listed_at").alias("arrival")
    )
    sort_key = F.struct("arrival", "url")
    first, latest = F.min(sort_key), F.max(sort_key)
    scenes = first_listings.groupBy("scene_id").agg(
        F.count("*").alias("n_products"),
        first["url"].alias("first_url"),
        latest["url"].alias("latest_url"),
        F.datediff(latest["arrival"].cast("date"), first["arrival"].cast("date")).alias(
            "days_between"
        ),
    )
    return with_published_flag(scenes.filter(F.col("n_products") > 1), catalogue)


def publication_backlog(
    entries: DataFrame,
    cells_by_country: DataFrame,
    catalogue: DataFrame,
    since: date = PUBLISHED_SINCE,
) -> DataFrame:
    """Count the published and pending scenes that cover each country's fields, by sensor and sensing month."""
    scenes = (
        entries.filter(F.col("sensing_day") >= since)
        .groupBy(
            "sensor",
            "cell_id",
            month_key(F.col("sensing_day")).alias("year_month"),
            "scene_id",
        )
        .agg(F.min("listed_at").alias("listed_at"))
    )
    is_published = F.col("is_published")
    country_scenes = lookup_join(with_grid_system(scenes), cells_by_country, CELL_KEY)
    return (
        with_published_flag(country_scenes, catalogue, since)
        .groupBy("iso_code", "sensor", "year_month")
        .agg(
            F.count("*").alias("n_scenes"),
            F.count_if(is_published).alias("n_published"),
            F.count_if(~is_published).alias("n_waiting"),
            F.min(F.when(~is_published, F.col("listed_at"))).alias("waiting_since"),
        )
    )


def _with_bounds(views: DataFrame) -> DataFrame:
    """Add min/max bounds and drop invalid boxes. A box that crosses the antimeridian is split into two rows."""
    north, south, west, east = (F.col("view")[name] for name in BBOX_COLUMNS)

    def x_range(start: Column, end: Column) -> Column:
        return F.struct(start.alias("xmin"), end.alias("xmax"))

    split_ranges = F.array(x_range(west, F.lit(180.0)), x_range(F.lit(-180.0), east))
    x_ranges = F.when(west <= east, F.array(x_range(west, east))).when(
        west > east, split_ranges
    )
    boxes = views.select(
        "*", south.alias("ymin"), north.alias("ymax"), F.inline(x_ranges)
    )
    return boxes.filter(
        (F.col("xmin") <= F.col("xmax")) & (F.col("ymin") <= F.col("ymax"))
    )
