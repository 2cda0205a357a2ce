"""Queries that replay the input tables through the streaming jobs and return the final sink contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.operators.acquisition.scenes import scene_entries
from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.analysis.zonal import store_field_boxes
from verdance.operators.spatial.coverage import Region
from verdance.operators.spatial.shapes import live_fields
from verdance.plans.selection import MapLayers
from verdance.queries.scenes import START
from verdance.sensors import SENSORS, Sensor
from verdance.sources.manifests import SELECTED
from verdance.sources.scene_index import stream_index_csv, write_index_csv
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import read_input
from verdance.streaming.acquisition import (
    NewScenesJob,
    SceneReadinessJob,
    TransferVolumeJob,
)
from verdance.streaming.base import partition_by_arrival, read_input_stream
from verdance.streaming.imagery import FieldAlertsJob, RunningMosaicJob, TileEviJob


def stream_new_scenes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three indexes and select unpublished products over European fields from 2018 onwards."""
    indexes = {
        sensor.name: _replay_index(spark, data_dir, sensor) for sensor in SENSORS
    }
    cells = MapLayers.read(spark, data_dir).wanted_cells(
        Region(continents=["EU"]), indexes
    )
    catalogue_path = f"{data_dir}/published_granules.parquet"
    job = NewScenesJob(
        fresh_folder(spark, "new-scenes"), cells, SceneFilter(START), catalogue_path
    )
    return job.catch_up(scene_entries(indexes))


def stream_scene_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time at which each selected scene had all its bands and metadata in the source store."""
    selected_lines = read_input(spark, data_dir, "manifest_lines").filter(
        F.col("stage") == SELECTED
    )
    job = SceneReadinessJob(fresh_folder(spark, "readiness"), selected_lines)
    return job.catch_up(_replay_table(spark, data_dir, "store_objects", "modified_at"))


def stream_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files, bytes and scenes transferred to the landing and archive stores per hour."""
    job = TransferVolumeJob(spark, fresh_folder(spark, "transfer-volume"))
    return job.catch_up(_replay_table(spark, data_dir, "store_objects", "modified_at"))


def stream_tile_evi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Landsat tile's usable pixel count, mean EVI and the arrival time of its last input."""
    job = TileEviJob(
        fresh_folder(spark, "tile-evi"), read_input(spark, data_dir, "scene_files")
    )
    tiles = job.catch_up(_replay_table(spark, data_dir, "band_tiles", "arrived_at"))
    return tiles.select(
        "product_id", "tile_y", "tile_x", "ready_at", "n_usable", "mean_evi"
    )


def stream_mosaic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each micro-batch into the mosaic and return the latest valid value per pixel."""
    job = RunningMosaicJob(spark, fresh_folder(spark, "running-mosaic"))
    return job.catch_up(_replay_table(spark, data_dir, "evi_tiles", "arrived_at"))


def stream_field_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sharp EVI drops in active fields, excluding those retracted after later tiles arrive."""
    field_index = store_field_boxes(
        live_fields(read_input(spark, data_dir, "field_shapes"))
    )
    job = FieldAlertsJob(fresh_folder(spark, "field-alerts"), field_index)
    return job.catch_up(_replay_table(spark, data_dir, "evi_tiles", "arrived_at"))


def _replay_table(
    spark: SparkSession, data_dir: str, table: str, arrival_col: str
) -> DataFrame:
    source_dir = fresh_folder(spark, f"arriving-{table}")
    partitioned_df, files_per_batch = partition_by_arrival(
        read_input(spark, data_dir, table), arrival_col
    )
    partitioned_df.write.parquet(source_dir)
    return read_input_stream(spark, table, source_dir, files_per_batch)


def _replay_index(spark: SparkSession, data_dir: str, sensor: Sensor) -> DataFrame:
    source_dir = fresh_folder(spark, f"arriving-{sensor.index_table}")
    partitioned_df, files_per_batch = partition_by_arrival(
        read_input(spark, data_dir, sensor.index_table), "listed_at"
    )
    write_index_csv(partitioned_df, source_dir)
    return stream_index_csv(spark, sensor.name, source_dir, files_per_batch)
