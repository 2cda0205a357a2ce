"""Input table schemas and helpers for reading and writing Parquet tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdance.sources import storage

SCHEMAS = {
    "landsat_index": """
        scene_id string, product_id string, spacecraft_id string, sensor_id string, date_acquired string,
        collection_number string, collection_category string, sensing_time timestamp_ntz, data_type string,
        wrs_path int, wrs_row int, cloud_cover double, north_lat double, south_lat double, west_lon double,
        east_lon double, total_size bigint, base_url string, listed_at timestamp_ntz""",
    "l8_index": """
        product_id string, entity_id string, acquisition_date string, cloud_cover double, processing_level string,
        wrs_path int, wrs_row int, min_lat double, min_lon double, max_lat double, max_lon double,
        download_url string, listed_at timestamp_ntz""",
    "s2_index": """
        granule_id string, product_id string, datatake_identifier string, mgrs_tile string, sensing_time string,
        total_size bigint, cloud_cover double, geometric_quality_flag string, generation_time string,
        north_lat double, south_lat double, west_lon double, east_lon double, base_url string,
        listed_at timestamp_ntz""",
    "field_shapes": "field_id bigint, layer string, deleted string, crop string, geom string",
    "countries": "iso_code string, continent string, geom string",
    "grid_cells": "grid_system string, wrs_path int, wrs_row int, mgrs_tile string, geom string",
    "published_granules": "file_location string, capture_date date",
    "manifest_lines": "run_day date, sensor string, stage string, line_text string",
    "store_objects": "bucket_name string, object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "scene_files": "product_id string, file_name string, file_text string, file_bytes binary",
    "delivered_files": "product_id string, file_name string, file_text string, file_bytes binary",
    "band_tiles": """
        product_id string, sensor string, band string, tile_y int, tile_x int, h int, w int, cells array<int>,
        epsg int, origin_x double, origin_y double, pixel_m int, arrived_at timestamp_ntz""",
    "swath_corners": """
        product_id string, ul_x double, ul_y double, ur_x double, ur_y double, ll_x double, ll_y double,
        lr_x double, lr_y double""",
    "evi_tiles": """
        product_id string, sensor string, capture_date date, tile_y int, tile_x int, cells array<float>,
        arrived_at timestamp_ntz""",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or folder) with the table's fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, data_dir, name) for name in names]


def file_stream_options(files_per_batch: int) -> dict[str, str]:
    """Return file source options. Raises ``maxFileAge``, whose default would skip late files over a week old."""
    return {"maxFilesPerTrigger": str(files_per_batch), "maxFileAge": "36500d"}


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(
            *(
                F.lit(None).cast(f.dataType).alias(f.name)
                for f in _to_struct_type(schema)
            )
        )
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if not storage.exists(spark, path):
        return empty_table(spark, schema)
    return (
        spark.read.schema(schema).parquet(path).select(*_to_struct_type(schema).names)
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails rather than overwriting an existing path."""
    rebalance_by(df, partition_by).write.options(**options).partitionBy(
        *partition_by
    ).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def get_or_create_derived_table(
    source_df: DataFrame, transform: Callable[[DataFrame], DataFrame], cache_dir: str
) -> DataFrame:
    """Return ``transform(source_df)``, cached across runs in ``cache_dir`` and keyed by a hash of the source rows.

    Changing the source creates a new cache entry. The marker file pointing to a table is written only after the
    table is complete, so an interrupted run cannot corrupt the cache.
    """
    spark = source_df.sparkSession
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    n_rows, digest = source_df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(38, 0)"))
    ).first()
    marker_path = f"{cache_dir}/{n_rows}_{digest}.txt"
    if not storage.exists(spark, marker_path):
        table_name = uuid.uuid4().hex
        transform(source_df).write.parquet(f"{cache_dir}/{table_name}")
        # A concurrent run may have already cached the same result.
        with suppress(FileExistsError):
            storage.write_note(spark, marker_path, table_name)
    return spark.read.parquet(
        f"{cache_dir}/{storage.read_text_file(spark, marker_path)}"
    )


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite) and return the full table."""
    if not partition_by:
        raise ValueError("replacing partitions needs at least one partition column")
    writer = (
        rebalance_by(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
    )
    writer.partitionBy(*partition_by).parquet(path)
    return read_table(df.sparkSession, path, df.schema)


def append_missing(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    within: Column | None = None,
    together: Sequence[Column | str] = (),
) -> None:
    """Append the rows whose keys are not already in the table, using null-safe key comparison.

    The call is idempotent, even after a partial failure. ``within`` is a predicate that every row of ``df`` must
    satisfy, such as a filter on the run day. It is pushed down so that files from other runs are skipped using their
    Parquet statistics. The output is repartitioned by ``together``, so rows with equal values go to the same file.
    """
    existing_df = read_table(df.sparkSession, path, df.schema)
    existing_df = (
        (existing_df if within is None else existing_df.filter(within))
        .select(*keys)
        .alias("stored")
    )
    join_condition = [
        F.col(f"offered.{key}").eqNullSafe(F.col(f"stored.{key}")) for key in keys
    ]
    new_df = df.alias("offered").join(existing_df, join_condition, "left_anti")
    output_df = new_df.repartition(*together) if together else new_df
    output_df.sortWithinPartitions(*keys).write.mode("append").parquet(path)


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Co-locate rows by ``columns`` with a rebalance hint, which lets Spark split skewed partitions."""
    return df.hint("rebalance", *columns) if columns else df


def _to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema
