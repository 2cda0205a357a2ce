"""Load the scene indexes into Parquet once, and keep a table of current scenes up to date."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.keys import month_key, parse_sensing_month
from verdance.operators.acquisition.scenes import (
    SCENE_STATE_SCHEMA,
    filter_valid_entries,
    union_indexes,
    merge_scene_states,
    to_scene_states,
)
from verdance.scaling.staging import materialize
from verdance.sources.batch_folders import BatchPartitionedTable
from verdance.sources.scene_index import read_index_csv
from verdance.sources.tables import write_table


def load_scene_indexes(
    spark: SparkSession, csv_paths: Mapping[str, str], output_dir: str
) -> DataFrame:
    """Read each sensor's gzip CSV once, deduplicate it, and write ``scenes`` partitioned by sensor and sensing month.

    Rows without a URL, cell or sensing day go to ``quarantine`` with their reason. Returns the stored entries.
    """
    indexes = {
        sensor: read_index_csv(spark, sensor, path)
        for sensor, path in csv_paths.items()
    }
    index_rows = materialize(union_indexes(indexes).distinct())
    write_table(
        index_rows.filter(F.col("reason") != "other_spacecraft"),
        f"{output_dir}/quarantine",
    )
    entries = filter_valid_entries(index_rows).withColumn(
        "sensing_month", month_key(F.col("sensing_day"))
    )
    return write_table(
        entries, f"{output_dir}/scenes", ["sensor", "sensing_month"]
    ).drop("sensing_month")


class SceneTable:
    """Table with one row per sensor and URL, holding the current entry and when it was first and last listed.

    Partitioned by the sensing month in the URL. New listings are mostly recent scenes, so a merge reads few partitions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchPartitionedTable(
            spark,
            path,
            SCENE_STATE_SCHEMA,
            ["sensor", "url"],
            ("month", parse_sensing_month(F.col("url"))),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last completed merge."""
        return self._table.read()

    def merge(self, entries: DataFrame) -> None:
        """Upsert newly listed and corrected entries. Batches may arrive out of order or be replayed."""
        changes = materialize(to_scene_states(entries))
        self._table.append(
            merge_scene_states(
                self._table.rows_for(changes.select("sensor", "url")), changes
            )
        )

    def backfill(self, entries: DataFrame, cutoff_date: date) -> None:
        """Merge entries listed before ``cutoff_date`` in one batch, then the rest in one batch per calendar quarter."""
        listed_at = F.col("listed_at")
        is_before_cutoff = listed_at < F.lit(cutoff_date).cast("timestamp_ntz")
        self.merge(entries.filter(is_before_cutoff))
        remaining = entries.filter(~is_before_cutoff)
        # Only the distinct quarters are collected to the driver: four dates per year.
        [quarters] = remaining.agg(
            F.collect_set(F.trunc(listed_at.cast("date"), "quarter"))
        ).first()
        for quarter in sorted(quarters):
            start, end = (
                F.add_months(F.lit(quarter), months).cast("timestamp_ntz")
                for months in (0, 3)
            )
            self.merge(remaining.filter((listed_at >= start) & (listed_at < end)))
