"""Publish the current mosaic of all sensors as web map tiles."""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.grids import MAP_TILE_SIZE, NO_DATA, WEB_MERCATOR_EPSG
from verdance.kernels import tiff
from verdance.kernels.web_mercator import MapTile
from verdance.operators.analysis.composites import latest_mosaic
from verdance.operators.analysis.granules import distinct_complete_tiles
from verdance.operators.analysis.map_tiles import (
    FIELD_ZOOM,
    apply_per_tile,
    build_tile_pyramid,
)
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.tables import write_table
from verdance.sources.task_files import create_file

_EQUATOR_M = 2 * math.pi * 6_378_137

# A full tile exceeds one megabyte, so limit the number of rows per Parquet row group.
_TABLE_OPTIONS = {"parquet.block.row.count.limit": "64"}


def publish_map_tiles(
    evi_tiles: DataFrame, output_dir: str, max_zoom: int = FIELD_ZOOM
) -> DataFrame:
    """Write a tile pyramid of each pixel's latest valid value to a new folder, and return the tile table.

    Each non-empty tile is a 256x256 Float32 GeoTIFF at ``<zoom>/<tile_x>/<tile_y>.tif``, with missing pixels set to
    nodata. The ``tiles`` table holds each tile's ``uri`` and its exact means and counts. It is committed after
    the last file is written, so a map server can switch over as soon as the table exists.
    """
    root = resolve_uri_prefix(evi_tiles.sparkSession, output_dir)
    pyramid = build_tile_pyramid(
        latest_mosaic(distinct_complete_tiles(evi_tiles)), max_zoom
    )
    tiles_with_uri = pyramid.withColumn(
        "uri",
        F.format_string("%s%d/%d/%d.tif", F.lit(root), "zoom", "tile_x", "tile_y"),
    )
    written = apply_per_tile(
        tiles_with_uri,
        partial(_write_tile_file, tiff.TileEncoder(NO_DATA)),
        tiles_with_uri.schema,
    )
    return write_table(written, f"{root}tiles", **_TABLE_OPTIONS)


def _write_tile_file(
    encoder: tiff.TileEncoder, tile: MapTile, row: pa.Table
) -> pa.Table:
    with create_file(row["uri"][0].as_py()) as stream:
        stream.write(_encode_geotiff(tile, encoder))
    return row


def _encode_geotiff(tile: MapTile, encoder: tiff.TileEncoder) -> bytes:
    values = np.full((tile.spots.max() // MAP_TILE_SIZE + 1, MAP_TILE_SIZE), np.nan)
    values.flat[tile.spots] = tile.evi
    data = encoder(values, MAP_TILE_SIZE)
    tile_size_m = _EQUATOR_M / 2**tile.zoom
    origin = (
        tile.tile_x * tile_size_m - _EQUATOR_M / 2,
        _EQUATOR_M / 2 - tile.tile_y * tile_size_m,
    )
    georef = tiff.Georeference(
        MAP_TILE_SIZE,
        MAP_TILE_SIZE,
        WEB_MERCATOR_EPSG,
        *origin,
        tile_size_m / MAP_TILE_SIZE,
        tile_size_m / MAP_TILE_SIZE,
    )

    def build_header(data_offset: int) -> bytes:
        image_tags = tiff.build_image_tags(
            MAP_TILE_SIZE,
            MAP_TILE_SIZE,
            MAP_TILE_SIZE,
            [data_offset],
            [len(data)],
            is_big=False,
        )
        return tiff.build_file_header(
            [{**image_tags, **tiff.build_geo_tags(georef, NO_DATA, {})}], is_big=False
        )

    return build_header(len(build_header(0))) + data
