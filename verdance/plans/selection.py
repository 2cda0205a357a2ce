"""Build the daily manifest of unpublished products that cover a region's fields."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition.scenes import scene_entries
from verdance.operators.acquisition.selection import SceneFilter, select_products
from verdance.operators.spatial.coverage import Region, wanted_cells
from verdance.operators.spatial.shapes import (
    SHAPE_COLUMNS,
    is_active_field,
    live_fields,
)
from verdance.scaling.staging import materialize
from verdance.sensors import sensor_named, get_sensors
from verdance.sources.manifests import SELECTED, build_sensor_runs, write_manifests
from verdance.sources.scene_index import read_index_csv
from verdance.sources.tables import get_or_create_derived_table, read_inputs


@dataclass(frozen=True)
class MapLayers:
    """Geometry tables for fields, countries and grid cells.

    Countries and grids rarely change. If ``zones_dir`` is set, their parsed geometries are cached there for later runs.
    ``fields_dir`` likewise caches the repaired geometries of active fields until any of them changes.
    """

    field_shapes: DataFrame
    countries: DataFrame
    grid_cells: DataFrame
    zones_dir: str | None = None
    fields_dir: str | None = None

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str,
        zones_dir: str | None = None,
        fields_dir: str | None = None,
    ) -> MapLayers:
        """Read the layers from a folder of input tables."""
        return cls(
            *read_inputs(spark, data_dir, "field_shapes", "countries", "grid_cells"),
            zones_dir,
            fields_dir,
        )

    def field_outlines(self) -> DataFrame:
        """Return the repaired geometry of every active field."""

        def repair_geometries(df: DataFrame) -> DataFrame:
            return live_fields(df).select("field_id", *SHAPE_COLUMNS)

        active_fields = self.field_shapes.filter(is_active_field()).select(
            "field_id", "layer", "deleted", "geom"
        )
        return (
            repair_geometries(active_fields)
            if self.fields_dir is None
            else get_or_create_derived_table(
                active_fields, repair_geometries, self.fields_dir
            )
        )

    def wanted_cells(
        self, region: Region, sensors: Iterable[str], points: DataFrame | None = None
    ) -> DataFrame:
        """Return the sensors' grid cells that intersect the region's active fields or any of the fallback ``points``."""
        grid = self.grid_cells.filter(
            F.col("grid_system").isin(
                [sensor_named(name).grid_system for name in sensors]
            )
        )
        return wanted_cells(
            self.field_outlines(),
            region.outlines(self.countries),
            grid,
            points,
            self.zones_dir,
        )


def select_scenes(
    sensor: str,
    index: str | DataFrame,
    layers: MapLayers,
    catalogue: DataFrame,
    lists_dir: str,
    *,
    run_day: date,
    start: date,
    end: date,
    continents: Sequence[str] = (),
    countries: Sequence[str] = (),
    cloud_limit: float | None = None,
    points: DataFrame | None = None,
) -> DataFrame:
    """Select one sensor's products and write their URLs to its ``selected`` manifest for the run day.

    ``index`` is the sensor's scene index, as a DataFrame or a gzip CSV path. Exactly one of ``continents`` and
    ``countries`` must define the region. ``points`` (from ``fallback_field_points``) adds the cells that contain them.
    Returns ``url``, ``scene_id`` and ``points_only``.
    """
    region = Region(continents, countries)
    scene_filter = SceneFilter(start, end, cloud_limit)
    if isinstance(index, str):
        index = read_index_csv(catalogue.sparkSession, sensor, index)
    indexes = {sensor_named(sensor).name: index}
    return select_for_sensors(
        indexes, layers, catalogue, lists_dir, run_day, region, scene_filter, points
    ).drop("sensor")


def select_for_sensors(
    indexes: Mapping[str, DataFrame],
    layers: MapLayers,
    catalogue: DataFrame,
    lists_dir: str,
    run_day: date,
    region: Region,
    rules: SceneFilter,
    points: DataFrame | None = None,
    point_sensors: Sequence[str] | None = None,
) -> DataFrame:
    """Select products for several sensors in one pass over the fields, overwriting only their manifests for the run day.

    The fallback ``points`` apply only to ``point_sensors``, which defaults to all sensors.
    """
    cells = layers.wanted_cells(region, indexes, points)
    is_eligible = ~F.col("points_only") | F.col("sensor").isin(
        [sensor.name for sensor in get_sensors(point_sensors)]
    )
    selected = materialize(
        select_products(scene_entries(indexes), cells, catalogue, rules).filter(
            is_eligible
        )
    )
    stage = F.lit(SELECTED)
    write_manifests(
        selected.withColumns(
            {"stage": stage, "run_day": F.lit(run_day), "line_text": F.col("url")}
        ),
        lists_dir,
        even_if_empty=build_sensor_runs(
            catalogue.sparkSession, list(indexes), run_day
        ).withColumn("stage", stage),
    )
    return selected
