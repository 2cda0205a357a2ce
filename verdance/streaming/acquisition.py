"""Streaming jobs for acquisition: new scene discovery, scene readiness and transfer volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.keys import month_key, parse_sensing_month
from verdance.functions.paths import url_to_folder, leading_segments, segment_count
from verdance.operators.acquisition.catalogue import (
    filter_catalogue_by_scenes,
    filter_unpublished,
)
from verdance.operators.acquisition.folders import listed_folders
from verdance.operators.acquisition.selection import SceneFilter, filter_entries
from verdance.operators.acquisition.transfers import ARCHIVE, LANDING
from verdance.operators.acquisition.validation import METADATA, match_required_files
from verdance.scaling.staging import materialize
from verdance.sensors import SENSORS, by_sensor
from verdance.sources.batch_folders import BatchPartitionedTable
from verdance.sources.catalogue_index import CatalogueIndex
from verdance.sources.task_files import TEMP_SUFFIX
from verdance.streaming.base import StreamJob


class NewScenesJob(StreamJob):
    """Filter a stream of index entries and append each matching, unpublished URL to a work list exactly once.

    Each micro-batch is checked against the current catalogue. URLs are deduplicated against the work list itself,
    so no streaming state is needed to detect a URL that is relisted years later. Reads of the work list, and of the
    index of a large catalogue, are pruned to the batch's sensing months.
    """

    def __init__(
        self, folder: str, cells: DataFrame, rules: SceneFilter, catalogue_path: str
    ):
        super().__init__(cells.sparkSession, folder)
        self._cells, self._rules = cells, rules
        self._catalogue = CatalogueIndex(
            self.spark, catalogue_path, f"{folder}/catalogue_index"
        )
        schema = "sensor string, url string, folder string"
        partition_spec = ("month", parse_sensing_month(F.col("url")))
        self._work_list = BatchPartitionedTable(
            self.spark, f"{folder}/work_list", schema, ["sensor", "url"], partition_spec
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_entries(stream_df, self._cells, self._rules).select(
            "sensor", "url", "scene_id"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        entries_df = materialize(batch_df.distinct())
        catalogue_df = filter_catalogue_by_scenes(
            self._catalogue.rows_for(entries_df), entries_df
        )
        urls_df = materialize(
            filter_unpublished(entries_df, catalogue_df)
            .select("sensor", "url")
            .distinct()
        )
        new_urls_df = urls_df.join(
            self._work_list.rows_for(urls_df), urls_df.columns, "left_anti"
        )
        self._work_list.append(
            new_urls_df.withColumn("folder", url_to_folder(F.col("url"))), batch_id
        )

    def read(self) -> DataFrame:
        return self._work_list.read()


class SceneReadinessJob(StreamJob):
    """Monitor a stream of store objects and emit each listed scene once its required bands and metadata have arrived.

    The streaming state holds one row per watched folder, with the earliest arrival time of each required file.
    """

    output_mode = "update"

    def __init__(self, folder: str, lines: DataFrame):
        super().__init__(lines.sparkSession, folder)
        self._watched = listed_folders(lines, "sensor").drop("url")
        schema = "sensor string, folder string, first_at timestamp_ntz, ready_at timestamp_ntz, wait_seconds bigint"
        partition_spec = ("month", parse_sensing_month(F.col("folder")))
        self._ready = BatchPartitionedTable(
            self.spark, f"{folder}/ready", schema, ["sensor", "folder"], partition_spec
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        required_files = by_sensor(
            lambda sensor: F.lit([*sensor.required_bands, METADATA])
        )
        files_df = match_required_files(self._watched, stream_df).withColumn(
            "number", F.array_position(required_files, F.col("need"))
        )
        max_required = max(len(sensor.required_bands) for sensor in SENSORS) + 1
        arrival_aggs = (
            F.min(F.when(F.col("number") == n, F.col("modified_at")))
            for n in range(1, max_required + 1)
        )
        arrival_times = F.slice(F.array(*arrival_aggs), 1, F.size(required_files))
        return (
            files_df.filter(F.col("need").isNotNull())
            .groupBy("sensor", "folder")
            .agg(arrival_times.alias("met_at"))
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        first_at = F.array_min("met_at")
        ready_at = F.array_max("met_at")
        time_cols = {
            "first_at": first_at,
            "ready_at": ready_at,
            "wait_seconds": F.timestamp_diff("SECOND", first_at, ready_at),
        }
        ready_df = (
            batch_df.filter(F.forall("met_at", lambda ts: ts.isNotNull()))
            .withColumns(time_cols)
            .drop("met_at")
        )
        self._ready.append(materialize(ready_df), batch_id)

    def read(self) -> DataFrame:
        return self._ready.read()


class TransferVolumeJob(StreamJob):
    """Aggregate a stream of store objects into hourly file, byte and scene counts for the landing and archive buckets.

    Each object is exploded into two rows, one for the object and one for its scene. Deduplicating these before
    aggregating gives distinct counts without collecting an hour's objects or scenes into a set.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = """bucket_name string, hour_start timestamp_ntz,
                    n_objects bigint, n_bytes bigint, n_scenes bigint, n_stopped bigint"""
        partition_spec = ("month", month_key(F.col("hour_start")))
        self._hours = BatchPartitionedTable(
            spark,
            f"{folder}/hours",
            schema,
            ["bucket_name", "hour_start"],
            partition_spec,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        key = F.col("object_key")
        modified_at = F.col("modified_at")
        name = F.col("name")
        is_object = F.col("kind") == 0
        hour_start = F.timestamp_add(
            "HOUR", F.hour(modified_at), F.to_date(modified_at).cast("timestamp_ntz")
        ).alias("hour_start")
        scene_prefix = F.when(segment_count(key) >= 3, leading_segments(key, F.lit(2)))
        return (
            stream_df.filter(F.col("bucket_name").isin(LANDING, ARCHIVE))
            .select(
                "bucket_name",
                hour_start,
                "size_bytes",
                F.posexplode(F.array(key, scene_prefix)).alias("kind", "name"),
            )
            .filter(name.isNotNull())
            .dropDuplicates(["bucket_name", "hour_start", "kind", "name"])
            .groupBy("bucket_name", "hour_start")
            .agg(
                F.count_if(is_object).alias("n_objects"),
                F.sum(F.when(is_object, F.col("size_bytes"))).alias("n_bytes"),
                F.count_if(~is_object).alias("n_scenes"),
                F.count_if(is_object & name.endswith(TEMP_SUFFIX)).alias("n_stopped"),
            )
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._hours.append(materialize(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._hours.read()
