"""Load files from scene folders in the landing zone using the ``scene_files`` table schema."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.functions.file_roles import (
    MTL_SUFFIX,
    SENTINEL_PRODUCT_XML,
    SENTINEL_TILE_XML,
)
from verdance.functions.keys import product_id_from_folder
from verdance.functions.paths import last_segment
from verdance.scaling.staging import repartition_by_keys
from verdance.sensors import SENTINEL
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.task_files import read_file

_FILES_PER_BATCH = 64


def read_band_files(classified_df: DataFrame, landing_dir: str) -> DataFrame:
    """Return the ``uri`` of each product's stack bands from the classified landing files, for ``read_geotiffs``."""
    uri = F.concat(
        F.lit(resolve_uri_prefix(classified_df.sparkSession, landing_dir)),
        F.min("object_key"),
    ).alias("uri")
    product_id = product_id_from_folder(F.col("scene_folder")).alias("product_id")
    return (
        classified_df.filter(F.col("stack").isNotNull())
        .groupBy(product_id, "sensor", "band")
        .agg(uri)
    )


def read_metadata_files(classified_df: DataFrame, landing_dir: str) -> DataFrame:
    """Read each product's MTL or granule XML as text, preferring the standard file name if there are several."""
    key = F.col("object_key")
    product_id = product_id_from_folder(F.col("scene_folder"))
    file_name = F.when(F.col("sensor") == SENTINEL.name, SENTINEL_TILE_XML).otherwise(
        F.concat(product_id, F.lit(MTL_SUFFIX))
    )
    preferred_key = F.min_by(
        key, F.struct(last_segment(key) != F.col("file_name"), F.length(key), key)
    )
    files_df = (
        classified_df.filter(
            (F.col("file_role") == "metadata")
            & (last_segment(key) != SENTINEL_PRODUCT_XML)
        )
        .withColumns({"product_id": product_id, "file_name": file_name})
        .groupBy("product_id", "file_name")
        .agg(
            F.concat(
                F.lit(resolve_uri_prefix(classified_df.sparkSession, landing_dir)),
                preferred_key,
            ).alias("uri")
        )
    )

    def load_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, _FILES_PER_BATCH):
                chunk = batch.slice(offset, _FILES_PER_BATCH)
                texts = pa.array(
                    map(_read_text_if_exists, chunk["uri"].to_pylist()), pa.string()
                )
                yield chunk.drop_columns("uri").append_column("file_text", texts)

    return repartition_by_keys(files_df, "uri").mapInArrow(
        load_text, "product_id string, file_name string, file_text string"
    )


def _read_text_if_exists(uri: str) -> str | None:
    try:
        return read_file(uri).decode(errors="replace")
    except FileNotFoundError:
        return None
