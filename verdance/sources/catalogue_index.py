"""An incremental index for scene lookups in a catalogue that is too large to scan on every batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.keys import parse_published_scene_id, scene_id_month
from verdance.scaling.lookup import LookupTable, get_broadcast_threshold
from verdance.sources import storage
from verdance.sources.batch_folders import BatchPartitionedTable
from verdance.sources.tables import SCHEMAS, read_table

_CATALOGUE_SCHEMA = SCHEMAS["published_granules"]


class CatalogueIndex:
    """An index of the catalogue at ``catalogue_path``, stored under ``folder`` and partitioned by sensing month.

    The catalogue is appended to by processing month and its capture dates can be wrong, so scans for a scene cannot
    be pruned. The index tracks each row's source file. A file is ingested once, when it first appears, and its rows
    are invalidated when it is deleted or rewritten. Other writers can therefore modify the catalogue without knowing
    about the index. Only one job may use a folder at a time.
    """

    def __init__(self, spark: SparkSession, catalogue_path: str, folder: str):
        self._spark = spark
        self._catalogue_path = catalogue_path
        self._files_path = f"{folder}/files"
        schema = f"scene_id string, file bigint, {_CATALOGUE_SCHEMA}"
        month = ("month", scene_id_month(F.col("scene_id")))
        self._rows = BatchPartitionedTable(
            spark, f"{folder}/rows", schema, ["scene_id", "file"], month
        )

    def rows_for(self, scenes: DataFrame) -> DataFrame:
        """Return a subset of the catalogue that is sufficient to determine whether each ``scene_id`` is published.

        It includes each scene's row with the latest capture date. A catalogue that fits within
        ``spark.verdance.broadcastBytes`` is cheaper to scan than to index, and is returned in full.
        """
        if storage.stored_bytes(
            self._spark, self._catalogue_path
        ) <= get_broadcast_threshold(self._spark):
            return read_table(self._spark, self._catalogue_path, _CATALOGUE_SCHEMA)
        listing = self._spark.read.format("binaryFile").load(self._catalogue_path)
        files = LookupTable(
            listing.select(_file_key(), _file_modified_time()), ["file"]
        )
        self._take_in(files.table)
        matched_df = self._rows.rows_for(scenes.select("scene_id").dropna())
        return files.join(matched_df, "left_semi").drop("scene_id", "file")

    def _take_in(self, files: DataFrame) -> None:
        """Index new files. They are marked as indexed last, so an interrupted run only causes them to be reingested."""
        indexed_files = read_table(self._spark, self._files_path, "file bigint")
        new_files = LookupTable(
            files.join(indexed_files, "file", "left_anti"),
            ["file"],
            earliest=F.min("written_at"),
        )
        if new_files.is_empty:
            return
        catalogue = self._spark.read.schema(_CATALOGUE_SCHEMA).parquet(
            self._catalogue_path
        )
        scene_id = parse_published_scene_id(F.col("file_location")).alias("scene_id")
        # Spark prunes files by modification time before opening them.
        recent = catalogue.filter(
            (_file_modified_time() >= new_files.facts["earliest"])
            & F.isnotnull("file_location")
        )
        new_df = new_files.join(
            recent.select(scene_id, _file_key(), "capture_date", "file_location"),
            "left_semi",
        )
        latest = new_df.groupBy("scene_id", "file").agg(
            F.max(F.struct("capture_date", "file_location")).alias("row")
        )
        self._rows.append(latest.select("scene_id", "file", "row.*"))
        new_files.table.select("file").hint("rebalance").write.mode("append").parquet(
            self._files_path
        )


def _file_key() -> Column:
    return F.xxhash64(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).alias("file")


def _file_modified_time() -> Column:
    return F.unix_micros("_metadata.file_modification_time").alias("written_at")
