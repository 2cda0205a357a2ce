"""Read GeoTIFF files into DataFrames of tiles."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdance.functions.file_roles import normalize_band_name
from verdance.functions.keys import product_sensor
from verdance.functions.pixels import pixel_x, pixel_y
from verdance.grids import TILE_SIZE
from verdance.kernels import tiff
from verdance.kernels.canvas import split_into_tiles
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import (
    ensure_min_partitions,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sources.task_files import open_file

GEOREFERENCE_COLUMNS = tiff.Georeference._fields
BAND_FILE_SUFFIX = ".TIF"
STRIPE_PIXELS_SETTING = "spark.verdance.stripePixels"
DEFAULT_STRIPE_PIXELS = 2_000_000

_STRIPES_DDL = """
    reason string, width int, height int, epsg int, origin_x double, origin_y double, scale_x double, scale_y double,
    top int, stripe struct<
        lines: int, uri: string, parts: array<binary>, storage: struct<
            kind: string, is_deflated: boolean, has_predictor: boolean, wide: int, high: int,
            offsets: array<bigint>, sizes: array<bigint>>>"""
_TILES_DDL = "tiles array<struct<tile_y: int, tile_x: int, cells: array<{cell_type}>>>"


def read_geotiffs(files_df: DataFrame, cell_type: str = "int") -> DataFrame:
    """Decode each row's ``file_bytes``, or the file at its ``uri``. Other columns identify the file and are preserved.

    Every file produces one metadata row with no tile, containing either its dimensions and georeferencing or the
    ``reason`` it is unreadable. A fully readable file also produces one row per tile, with nulls for NaN and
    out-of-bounds cells. Files are split into stripes of about ``spark.verdance.stripePixels`` pixels, which are
    decoded independently.

    ``cell_type`` is ``int`` for digital numbers (out-of-range values become null), ``float`` or ``double``. A file
    that does not exist is reported as ``missing``; any other storage error fails the job.
    """
    source = "file_bytes" if "file_bytes" in files_df.columns else "uri"
    key_schema = files_df.drop(source).schema.toNullable()
    stripe_pixels = int(
        files_df.sparkSession.conf.get(
            STRIPE_PIXELS_SETTING, str(DEFAULT_STRIPE_PIXELS)
        )
    )
    stripe_schema = StructType([*key_schema, *StructType.fromDDL(_STRIPES_DDL)])
    decoded_schema = StructType(
        [
            *stripe_schema[:-1],
            *StructType.fromDDL(_TILES_DDL.format(cell_type=cell_type)),
        ]
    )
    split_files = partial(
        _split_files, source, stripe_pixels, to_arrow_schema(stripe_schema)
    )
    if source == "uri":
        stripes_df = repartition_by_keys(
            repartition_by_keys(files_df, "uri").mapInArrow(split_files, stripe_schema),
            *key_schema.names,
            "top",
        )
    else:
        stripes_df = (
            ensure_min_partitions(files_df)
            .mapInArrow(split_files, stripe_schema)
            .dropDuplicates([*key_schema.names, "top"])
        )
    stripes_df = stripes_df.mapInArrow(
        partial(_decode_stripes, cell_type == "int", to_arrow_schema(decoded_schema)),
        decoded_schema,
    )

    is_corrupt_stripe = F.col("reason").isNotNull() & F.col("width").isNotNull()
    stripes_df, metrics = materialize_and_measure(
        stripes_df, n_damaged_within=F.count_if(is_corrupt_stripe)
    )
    if metrics["n_damaged_within"]:
        corrupt_files_df = (
            stripes_df.where(is_corrupt_stripe)
            .groupBy(*key_schema.names)
            .agg(F.min("reason").alias("reason"))
        )
        remaining_df = lookup_join(
            stripes_df, corrupt_files_df, key_schema.names, "left_anti"
        )
        stripes_df = remaining_df.unionByName(
            corrupt_files_df.withColumn("top", F.lit(0)), allowMissingColumns=True
        )
    tiles_df = stripes_df.select("*", F.inline("tiles"))
    return tiles_df.unionByName(
        stripes_df.where(F.col("top") == 0), allowMissingColumns=True
    ).drop("top", "tiles")


def select_band_files(scene_files: DataFrame) -> DataFrame:
    """Select files named ``<product_id>_<band>.TIF``, adding ``sensor`` and the normalized ``band`` name."""
    file_name = F.col("file_name")
    prefix = F.concat("product_id", F.lit("_"))
    raw_band = F.substr(
        file_name,
        F.length(prefix) + 1,
        F.length(file_name) - F.length(prefix) - len(BAND_FILE_SUFFIX),
    )
    files_df = scene_files.where(
        file_name.startswith(prefix) & file_name.endswith(BAND_FILE_SUFFIX)
    )
    bands_df = files_df.withColumn(
        "sensor", product_sensor(F.col("product_id"))
    ).withColumn("band", normalize_band_name(raw_band))
    return bands_df.select("product_id", "sensor", "band", "file_bytes")


def to_band_tiles(decoded_df: DataFrame) -> DataFrame:
    """Convert the tiles of decoded band files to the ``band_tiles`` schema for stacking."""
    size_columns = dict(
        h=F.lit(TILE_SIZE),
        w=F.lit(TILE_SIZE),
        pixel_m=F.round("scale_x").try_cast("int"),
    )
    return (
        decoded_df.where(F.col("cells").isNotNull())
        .withColumns(size_columns)
        .drop("reason")
    )


def explode_band_pixels(band_tiles: DataFrame) -> DataFrame:
    """Explode decoded band tiles into one row per non-zero pixel, with its centre coordinates in metres."""
    pixels_df = band_tiles.select(
        "*", F.posexplode("cells").alias("spot", "pixel_value")
    ).where(F.col("pixel_value") != 0)
    y = pixel_y(F.col("spot"))
    x = pixel_x(F.col("spot"))
    return pixels_df.select(
        "product_id",
        "band",
        y.alias("y"),
        x.alias("x"),
        "pixel_value",
        "epsg",
        (F.col("origin_x") + (x + 0.5) * F.col("scale_x")).alias("easting"),
        (F.col("origin_y") - (y + 0.5) * F.col("scale_y")).alias("northing"),
    )


def _split_files(
    source: str,
    stripe_pixels: int,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per stripe, including its encoded bytes unless they can be read from a URI later."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        uri = row[source] if source == "uri" else None
        try:
            with _open(uri) if uri else pa.BufferReader(row[source] or b"") as file:
                georeference, storage = tiff.read_directory(file)
                for top, n_lines, stripe_storage in _plan_stripes(
                    georeference, storage, stripe_pixels
                ):
                    stripe = dict(
                        lines=n_lines,
                        uri=uri,
                        parts=None if uri else _read_segments(file, stripe_storage),
                        storage=stripe_storage._asdict(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [dict(row, **georeference._asdict(), top=top, stripe=stripe)],
                        schema,
                    )
        except tiff.CorruptFileError as error:
            yield pa.RecordBatch.from_pylist(
                [dict(row, reason=str(error), top=0)], schema
            )


def _open(uri: str) -> pa.NativeFile:
    try:
        return open_file(uri)
    except FileNotFoundError as error:
        raise tiff.CorruptFileError("missing") from error


def _plan_stripes(
    place: tiff.Georeference, storage: tiff.StorageLayout, pixels: int
) -> Iterator[tuple[int, int, tiff.StorageLayout]]:
    """Yield each stripe's first line, height and storage layout, aligned to both TIFF segments and output tiles."""
    alignment = math.lcm(storage.high, TILE_SIZE)
    segments_across = math.ceil(place.width / storage.wide)
    stripe_height = alignment * max(1, pixels // (alignment * place.width))
    for top in range(0, place.height, stripe_height):
        segment_slice = slice(
            top // storage.high * segments_across,
            (top + stripe_height) // storage.high * segments_across,
        )
        stripe_storage = storage._replace(
            offsets=storage.offsets[segment_slice], sizes=storage.sizes[segment_slice]
        )
        yield top, min(stripe_height, place.height - top), stripe_storage


def _read_segments(file: pa.NativeFile, storage: tiff.StorageLayout) -> list[bytes]:
    return [
        file.read_at(size, offset)
        for offset, size in zip(storage.offsets, storage.sizes)
    ]


def _decode_stripes(
    as_int: bool, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Decode stripes into tiles, keeping output rows bounded in size even for single-strip files."""
    for row_batch in (
        batch.slice(index, 1) for batch in batches for index in range(batch.num_rows)
    ):
        [row], columns = row_batch.to_pylist(), dict(
            zip(row_batch.schema.names, row_batch.columns), tiles=pa.nulls(1)
        )
        try:
            column_updates = (
                _split_into_tile_rows(_decode_stripe_lines(row), row["top"], as_int)
                if row["stripe"]
                else [{}]
            )
        except tiff.CorruptFileError as error:
            column_updates = [dict(reason=[str(error)])]
        for update in column_updates:
            yield pa.record_batch(columns | update).select(schema.names).cast(schema)


def _decode_stripe_lines(row: dict) -> np.ndarray:
    stripe = row["stripe"]
    storage = tiff.StorageLayout(**stripe["storage"])
    segments = stripe["parts"]
    if segments is None:
        with _open(stripe["uri"]) as file:
            segments = _read_segments(file, storage)
    return tiff.decode_lines(segments, storage, stripe["lines"], row["width"])


def _split_into_tile_rows(lines: np.ndarray, top: int, as_int: bool) -> Iterator[dict]:
    chunk_height = TILE_SIZE * math.ceil(
        DEFAULT_STRIPE_PIXELS / (TILE_SIZE * lines.shape[1])
    )
    for start_line in range(0, len(lines), chunk_height):
        values = lines[start_line : start_line + chunk_height].astype(float)
        if as_int:
            values = np.where(np.abs(values) < 2**31, np.trunc(values), np.nan)
        padded = np.pad(
            values,
            [(0, -length % TILE_SIZE) for length in values.shape],
            constant_values=np.nan,
        )
        tile_y, tile_x, (cells,) = split_into_tiles(padded)
        tile_y += (top + start_line) // TILE_SIZE
        tiles = pa.StructArray.from_arrays(
            [tile_y, tile_x, cells], ["tile_y", "tile_x", "cells"]
        )
        yield dict(
            top=[top + start_line],
            tiles=pa.ListArray.from_arrays([0, len(tiles)], tiles),
        )
