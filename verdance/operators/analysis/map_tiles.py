"""Convert a mosaic into a Web Mercator tile pyramid for web maps, from field level up to the whole world.

At zoom ``z`` the world is ``2 ** z`` tiles square. Tiles are sparse: only pixels with a value are stored, as the arrays
of a :class:`~verdance.kernels.web_mercator.MapTile`. Each group is bounded by one tile, regardless of spatial skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from functools import partial, reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from verdance.functions.pixels import y_to_latitude, x_to_longitude, int_divide
from verdance.grids import MAP_TILE_SIZE, TILE_SIZE
from verdance.kernels.web_mercator import MapTile, iter_overview_tiles, sample
from verdance.scaling.staging import materialize, repartition_by_keys

FIELD_ZOOM = 13
"""The lowest zoom level whose pixels are finer than those of the shared grid."""

MAP_TILE_KEY = ("zoom", "tile_y", "tile_x")

_ARRAY_FIELDS = dict(
    spots=pa.list_(pa.int32()),
    n_values=pa.list_(pa.int64()),
    evi=pa.list_(pa.float64()),
)
_TILE_SCHEMA = pa.schema({**dict.fromkeys(MAP_TILE_KEY, pa.int32()), **_ARRAY_FIELDS})
_ZOOMS_PER_PASS = int(math.log2(MAP_TILE_SIZE))
_OUT_OF_BOUNDS_LATITUDE = 86.0


def build_tile_pyramid(mosaic: DataFrame, max_zoom: int = FIELD_ZOOM) -> DataFrame:
    """Build the non-empty map tiles for zooms 0 to ``max_zoom`` from a mosaic with one range-masked tile per position.

    At ``max_zoom``, each pixel samples the mosaic at its centre. At lower zooms, each pixel is the mean of the
    ``max_zoom`` values it covers, so every zoom aggregates the same values. A tile reduces to one pixel over eight
    zooms, so each pass generates up to eight levels and then merges the partial tiles. Fourteen zooms take two passes.
    """
    if max_zoom < FIELD_ZOOM:
        raise ValueError(
            f"a finest zoom below {FIELD_ZOOM} would skip pixels of the mosaic"
        )
    levels = [materialize(_build_finest_tiles(mosaic, max_zoom))]
    for zoom in range(max_zoom, 0, -_ZOOMS_PER_PASS):
        downsample = partial(_downsample_tile, max(zoom - _ZOOMS_PER_PASS, 0))
        merged = _merge_tile_parts(
            apply_per_tile(
                levels[-1].where(F.col("zoom") == zoom),
                downsample,
                from_arrow_schema(_TILE_SCHEMA),
            )
        )
        levels.append(materialize(merged) if zoom > _ZOOMS_PER_PASS else merged)
    return reduce(DataFrame.union, levels)


def explode_map_tiles(tiles: DataFrame) -> DataFrame:
    """Explode map tiles into one row per non-empty pixel, with its global ``y`` and ``x`` at that ``zoom``."""
    pixel_index = F.col("spots")
    y = (
        F.col("tile_y") * MAP_TILE_SIZE + int_divide(pixel_index, MAP_TILE_SIZE)
    ).alias("y")
    x = (F.col("tile_x") * MAP_TILE_SIZE + pixel_index % MAP_TILE_SIZE).alias("x")
    pixels = tiles.select(*MAP_TILE_KEY, F.inline(F.arrays_zip(*_ARRAY_FIELDS)))
    return pixels.select("zoom", y, x, "tile_y", "tile_x", "n_values", "evi")


def apply_per_tile(
    tiles: DataFrame, func: Callable[[MapTile, pa.Table], pa.Table], schema: StructType
) -> DataFrame:
    """Apply ``func`` to each tile of a pyramid, passing it the tile and its source row.

    A full tile exceeds a megabyte, so each is sent to Python as its own group rather than in a batch of thousands.
    """

    def apply(row: pa.Table) -> pa.Table:
        key = (row[name][0].as_py() for name in MAP_TILE_KEY)
        arrays = (row[name][0].values.to_numpy() for name in _ARRAY_FIELDS)
        return func(MapTile(*key, *arrays), row)

    return (
        repartition_by_keys(tiles, *MAP_TILE_KEY)
        .groupBy(*MAP_TILE_KEY)
        .applyInArrow(apply, schema)
    )


def _build_finest_tiles(mosaic: DataFrame, zoom: int) -> DataFrame:
    """Assign each mosaic tile to the map tiles it overlaps, then resample the mosaic into those tiles."""

    def to_mercator_y(y: Column) -> Column:
        latitude = F.greatest(
            F.least(y_to_latitude(y), F.lit(_OUT_OF_BOUNDS_LATITUDE)),
            F.lit(-_OUT_OF_BOUNDS_LATITUDE),
        )
        return 0.5 - F.asinh(F.tan(F.radians(latitude))) / (2 * math.pi)

    def to_mercator_x(x: Column) -> Column:
        return 0.5 + x_to_longitude(x) / 360

    def explode_tile_range(start: Column, stop: Column) -> Column:
        first = F.greatest(F.floor(start * 2**zoom), F.lit(0))
        last = F.least(F.ceil(stop * 2**zoom), F.lit(2**zoom)) - 1
        return F.explode(F.when(first <= last, F.sequence(first, last)))

    def resample_tile(key: tuple[pa.Scalar, ...], source_tiles: pa.Table) -> pa.Table:
        tile_ys = source_tiles["tile_y"].to_numpy()
        tile_xs = source_tiles["tile_x"].to_numpy()
        values = pc.list_flatten(source_tiles["cells"]).to_numpy()
        return _to_arrow_table(
            [sample(zoom, *(part.as_py() for part in key), tile_ys, tile_xs, values)]
        )

    top = F.col("tile_y").cast("double") * TILE_SIZE
    left = F.col("tile_x").cast("double") * TILE_SIZE
    assigned = (
        mosaic.withColumn(
            "map_y",
            explode_tile_range(to_mercator_y(top), to_mercator_y(top + TILE_SIZE)),
        )
        .withColumn(
            "map_x",
            explode_tile_range(to_mercator_x(left), to_mercator_x(left + TILE_SIZE)),
        )
        .select("map_y", "map_x", "tile_y", "tile_x", "cells")
    )
    return (
        repartition_by_keys(assigned, "map_y", "map_x")
        .groupBy("map_y", "map_x")
        .applyInArrow(resample_tile, from_arrow_schema(_TILE_SCHEMA))
    )


def _downsample_tile(min_zoom: int, tile: MapTile, _: pa.Table) -> pa.Table:
    return _to_arrow_table(iter_overview_tiles(tile, min_zoom))


def _merge_tile_parts(parts: DataFrame) -> DataFrame:
    """Merge partial tiles by concatenating their arrays, which is safe because the parts never share a pixel."""
    grouped = (
        repartition_by_keys(parts, *MAP_TILE_KEY)
        .groupBy(*MAP_TILE_KEY)
        .agg(F.collect_list(F.struct(*_ARRAY_FIELDS)).alias("parts"))
    )
    return grouped.select(
        *MAP_TILE_KEY,
        *(F.flatten(f"parts.{name}").alias(name) for name in _ARRAY_FIELDS),
    )


def _to_arrow_table(tiles: Iterable[MapTile]) -> pa.Table:
    rows = [
        tile._replace(spots=tile.spots.astype("int32"))._asdict()
        for tile in tiles
        if len(tile.spots)
    ]
    return pa.Table.from_pylist(rows, _TILE_SCHEMA)
