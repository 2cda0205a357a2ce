"""Queries that select scenes from the indexes and monitor the catalogue."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition import catalogue, scene_reports, selection
from verdance.operators.acquisition.scenes import union_indexes, scene_entries
from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.spatial import coverage
from verdance.operators.spatial.coverage import Region
from verdance.operators.spatial.shapes import fallback_field_points, live_fields
from verdance.plans import scene_tables
from verdance.plans.daily import DailyRun
from verdance.plans.selection import MapLayers, select_scenes
from verdance.sensors import SENSORS, sensor_named
from verdance.sources.scene_index import read_indexes, write_index_csv
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input

RUN_DAY = date(2022, 3, 15)
START, END = date(2018, 1, 1), date(2022, 1, 1)
BASE_TABLE_CUTOFF = date(2021, 1, 1)


def select_scenes_l8(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select unpublished 2018-2021 Landsat-8 products over European fields with at most 60% cloud cover."""
    return _run_selection(
        spark, data_dir, "l8", continents=["EU"], cloud_limit=60
    ).drop("points_only")


def select_scenes_l7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select unpublished 2018-2021 Landsat-7 products over fields in countries XB and XF."""
    return _run_selection(spark, data_dir, "l7", countries=["XB", "XF"]).drop(
        "points_only"
    )


def select_scenes_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select unpublished Sentinel-2 products generated in 2018-2021 over European and North American fields."""
    return _run_selection(spark, data_dir, "sentinel", continents=["EU", "NA"]).drop(
        "points_only"
    )


def select_scenes_with_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select Landsat-8 products over South American fields or in grid cells containing fallback field points."""
    points = fallback_field_points(read_input(spark, data_dir, "field_shapes"))
    return _run_selection(
        spark, data_dir, "l8", continents=["SA"], cloud_limit=60, points=points
    )


def daily_acquisition_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and validate scenes for Europe and the Americas, plan the downloads, and return each scene's outcome."""
    return DailyRun(
        indexes=read_indexes(spark, data_dir),
        layers=MapLayers.read(spark, data_dir),
        catalogue=_catalogue(spark, data_dir),
        objects=read_input(spark, data_dir, "store_objects"),
        region=Region(continents=["EU", "NA", "SA"]),
        rules=SceneFilter(START, END),
        run_day=RUN_DAY,
        output_dir=fresh_folder(spark, "daily"),
    ).run()


def selection_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products per sensor that remain after each filter of the European selection."""
    indexes = read_indexes(spark, data_dir)
    cells = MapLayers.read(spark, data_dir).wanted_cells(
        Region(continents=["EU"]), indexes
    )
    return selection.selection_funnel(
        union_indexes(indexes),
        cells,
        _catalogue(spark, data_dir),
        SceneFilter(START, END),
    )


def load_scene_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gzip CSV exports of all three indexes into one typed, deduplicated table."""
    output_dir = fresh_folder(spark, "indexes")
    paths = {
        sensor.name: _export_index(spark, data_dir, sensor.name, output_dir)
        for sensor in SENSORS
    }
    return scene_tables.load_scene_indexes(spark, paths, output_dir)


def merge_index_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each later quarter into the 2020 scene table and label each row as kept, inserted or updated."""
    table = scene_tables.SceneTable(spark, fresh_folder(spark, "scene-table"))
    table.backfill(_entries(spark, data_dir), BASE_TABLE_CUTOFF)
    cutoff = F.lit(BASE_TABLE_CUTOFF).cast("timestamp_ntz")
    result = F.when(F.col("last_listed_at") < cutoff, "kept").when(
        F.col("first_listed_at") >= cutoff, "inserted"
    )
    return table.read().withColumn("merge_result", result.otherwise("updated"))


def best_scene_per_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least cloudy product across all sensors for each active field and month."""
    layers = MapLayers.read(spark, data_dir)
    cells = coverage.field_cells(live_fields(layers.field_shapes), layers.grid_cells)
    return scene_reports.best_scene_per_field(_entries(spark, data_dir), cells)


def substitute_cloudy_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest usable Sentinel-2 product within eight days of each Landsat-8 product above 60% cloud cover."""
    return scene_reports.substitute_cloudy_scenes(_entries(spark, data_dir))


def publication_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unpublished scenes over active fields by country, sensor and month."""
    layers = MapLayers.read(spark, data_dir)
    cells = coverage.cells_by_country(
        live_fields(layers.field_shapes), layers.countries, layers.grid_cells
    )
    return scene_reports.publication_backlog(
        _entries(spark, data_dir), cells, _catalogue(spark, data_dir)
    )


def reprocessed_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scenes that have multiple products, with the first and latest product of each."""
    return scene_reports.reprocessed_scenes(
        _entries(spark, data_dir), _catalogue(spark, data_dir)
    )


def cell_revisit_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's revisit gaps between scenes with at most 60% cloud cover."""
    return scene_reports.revisit_gaps(_entries(spark, data_dir))


def audit_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct catalogue row with its data quality finding."""
    return catalogue.audit_catalogue(
        _catalogue(spark, data_dir), _entries(spark, data_dir)
    )


def published_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts for each monthly directory on the map server."""
    return catalogue.summarize_folder_usage(_catalogue(spark, data_dir))


def _run_selection(
    spark: SparkSession, data_dir: str, sensor: str, **options
) -> DataFrame:
    output_dir = fresh_folder(spark, "selection")
    index_csv = _export_index(spark, data_dir, sensor, output_dir)
    layers = MapLayers.read(spark, data_dir)
    published = _catalogue(spark, data_dir)
    date_options = dict(run_day=RUN_DAY, start=START, end=END)
    return select_scenes(
        sensor,
        index_csv,
        layers,
        published,
        f"{output_dir}/lists",
        **date_options,
        **options,
    )


def _export_index(
    spark: SparkSession, data_dir: str, sensor: str, output_dir: str
) -> str:
    """Export an index unchanged in the provider's CSV format and return its path."""
    table = sensor_named(sensor).index_table
    write_index_csv(read_input(spark, data_dir, table), f"{output_dir}/{table}")
    return f"{output_dir}/{table}"


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return scene_entries(read_indexes(spark, data_dir))


def _catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "published_granules")
