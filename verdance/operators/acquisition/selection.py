"""Filters that select which listed products to download."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.operators.acquisition.catalogue import (
    filter_unpublished,
    with_published_flag,
)
from verdance.operators.spatial.coverage import CELL_KEY
from verdance.scaling.lookup import lookup_join
from verdance.sensors import SENSORS, by_sensor


@dataclass(frozen=True)
class SceneFilter:
    """A date range from ``start`` (inclusive) to ``end`` (exclusive), and a cloud cover limit in percent.

    If no limit is set, the sensor's default applies: 60 for Landsat-8 and none for the others. Sentinel-2 products
    are filtered by generation date, so that reprocessed ones are picked up.
    """

    start: date
    end: date | None = None
    cloud_limit: float | None = None

    def is_in_range(self) -> Column:
        """Return whether an entry falls within the date range."""
        day = by_sensor(lambda sensor: F.col(sensor.selection_day))
        return (
            day >= self.start
            if self.end is None
            else (day >= self.start) & (day < self.end)
        )

    def is_clear(self) -> Column:
        """Return whether an entry is within the cloud limit. A null cloud cover fails any limit."""
        if self.cloud_limit is not None:
            return F.col("cloud_cover") <= self.cloud_limit
        return by_sensor(
            lambda sensor: sensor.cloud_limit is None
            or F.col("cloud_cover") <= sensor.cloud_limit
        )


def with_grid_system(entries: DataFrame) -> DataFrame:
    """Add the ``grid_system`` that each row's sensor uses for its cell ids."""
    return entries.withColumn(
        "grid_system", by_sensor(lambda sensor: sensor.grid_system)
    )


def filter_entries(
    entries: DataFrame, cells: DataFrame, scene_filter: SceneFilter
) -> DataFrame:
    """Keep the entries that pass the filter and lie in one of the cells. ``entries`` may be a streaming DataFrame."""
    return lookup_join(
        with_grid_system(
            entries.filter(scene_filter.is_in_range() & scene_filter.is_clear())
        ),
        cells,
        CELL_KEY,
    )


def select_products(
    entries: DataFrame,
    cells: DataFrame,
    catalogue: DataFrame,
    scene_filter: SceneFilter,
) -> DataFrame:
    """Return one row per sensor and URL that has a matching entry whose scene is not yet published.

    ``scene_id`` is the minimum over those entries; ``points_only`` flags URLs matched only by extra points.
    """
    candidates = (
        filter_entries(entries, cells, scene_filter)
        .select("sensor", "url", "scene_id", "by_field")
        .distinct()
    )
    return (
        filter_unpublished(candidates, catalogue)
        .groupBy("sensor", "url")
        .agg(
            F.min("scene_id").alias("scene_id"),
            (~F.bool_or("by_field")).alias("points_only"),
        )
    )


def selection_funnel(
    index_rows: DataFrame,
    cells: DataFrame,
    catalogue: DataFrame,
    scene_filter: SceneFilter,
) -> DataFrame:
    """Count, per sensor, the distinct URLs with a row that passes each filter step and all preceding steps."""
    listed = (
        with_grid_system(index_rows.filter(F.col("url") != ""))
        .withColumns(
            {
                "is_in_range": scene_filter.is_in_range(),
                "is_clear": scene_filter.is_clear(),
            }
        )
        .select(
            "sensor", "url", *CELL_KEY, "scene_id", "reason", "is_in_range", "is_clear"
        )
        .distinct()
    )
    flagged = with_published_flag(
        lookup_join(listed, cells, CELL_KEY, "left"), catalogue
    )
    steps = {
        "n_listed": F.lit(True),
        "n_entries": F.col("reason").isNull(),
        "n_covering": F.col("by_field").isNotNull(),
        "n_in_range": F.col("is_in_range"),
        "n_clear": F.col("is_clear"),
        "n_unpublished": ~F.col("is_published"),
    }
    cumulative_condition, flags = F.lit(True), []
    for name, condition in steps.items():
        cumulative_condition &= condition
        flags.append(F.bool_or(cumulative_condition).alias(name))
    all_sensors = index_rows.sparkSession.range(1).select(
        F.explode(F.lit([s.name for s in SENSORS])).alias("sensor")
    )
    urls = (
        flagged.groupBy("sensor", "url")
        .agg(*flags)
        .unionByName(all_sensors, allowMissingColumns=True)
    )
    return urls.groupBy("sensor").agg(*(F.count_if(name).alias(name) for name in steps))
