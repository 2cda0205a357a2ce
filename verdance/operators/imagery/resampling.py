"""Nearest-neighbour resampling of band tiles onto the working grid, in two phases separated by one shuffle.

Before the shuffle each tile is split into *pieces*, one for every working tile that it overlaps. A tile at the working
resolution gives one piece and a 60 m tile gives nine. A 10 m tile is downsampled to one quadrant of a working tile;
after the shuffle the four quadrants are mosaicked. A piece's ``slot`` encodes its layer and its quadrant, if any.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.pixels import indexes, int_divide
from verdance.grids import TILE_SIZE
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import by_sensor

_HALF_TILE = TILE_SIZE // 2
_LEFT_QUARTERS = [0, 2]
_RIGHT_QUARTERS = [1, 3]
_WHOLE = 4
_SLOTS_PER_LAYER = 5


def resample_to_pieces(tiles: DataFrame) -> DataFrame:
    """Resample tiles that have a ``layer`` index into pieces, with the working grid's tile position and ``pixel_m``."""
    piece_size = F.col("side")
    piece_y = F.col("piece_y")
    piece_x = F.col("piece_x")
    pieces = (
        tiles.withColumns(
            {
                "native_m": F.col("pixel_m"),
                "pixel_m": by_sensor(lambda sensor: sensor.pixel_m),
            }
        )
        .withColumn(
            "side",
            F.when(F.col("native_m") < F.col("pixel_m"), _HALF_TILE).otherwise(
                TILE_SIZE
            ),
        )
        .withColumn(
            "piece_y", F.explode(_target_piece_indices(F.col("tile_y"), F.col("h")))
        )
        .withColumn(
            "piece_x", F.explode(_target_piece_indices(F.col("tile_x"), F.col("w")))
        )
    )
    needs_resampling = (F.col("native_m") != F.col("pixel_m")) | (
        F.col("w") != TILE_SIZE
    )
    row_offsets = F.transform(
        _source_pixel_indices(piece_y, F.col("tile_y"), F.col("h")),
        lambda row: row * F.col("w"),
    )
    indexed = with_columns_no_pushdown(
        pieces,
        starts=F.when(needs_resampling, row_offsets),
        columns=F.when(
            needs_resampling,
            _source_pixel_indices(piece_x, F.col("tile_x"), F.col("w")),
        ),
    )
    resampled_rows = F.transform(
        "starts",
        lambda start: F.transform(
            "columns", lambda column: F.get("cells", start + column)
        ),
    )
    quadrant = F.when(piece_size == TILE_SIZE, _WHOLE).otherwise(
        piece_y % 2 * 2 + piece_x % 2
    )
    return indexed.withColumns(
        {
            "tile_y": int_divide(piece_y * piece_size, TILE_SIZE),
            "tile_x": int_divide(piece_x * piece_size, TILE_SIZE),
            "slot": F.col("layer") * _SLOTS_PER_LAYER + quadrant,
            "cells": F.when(needs_resampling, F.flatten(resampled_rows)).otherwise(
                F.col("cells")
            ),
        }
    )


def assemble_layer(pieces: Column, layer: Column) -> Column:
    """Assemble one layer's cells from the ``(slot, cells)`` pieces of a working tile; null if the layer has none."""

    def get_piece(quadrant: Column | int) -> Column:
        position = F.array_position(pieces["slot"], layer * _SLOTS_PER_LAYER + quadrant)
        return F.get(pieces, (position - 1).cast("int"))["cells"]

    def get_quadrants(quadrants: list[int]) -> Column:
        null_cells = F.array_repeat(F.lit(None).cast("int"), _HALF_TILE * _HALF_TILE)
        return F.transform(
            F.lit(quadrants),
            lambda quadrant: F.coalesce(get_piece(quadrant), null_cells),
        )

    def hstack(left: Column, right: Column) -> Column:
        def row_halves(n: Column) -> Column:
            return F.array(
                F.slice(left, n * _HALF_TILE + 1, _HALF_TILE),
                F.slice(right, n * _HALF_TILE + 1, _HALF_TILE),
            )

        return F.flatten(F.flatten(F.transform(indexes(_HALF_TILE), row_halves)))

    has_pieces = F.exists(
        pieces["slot"], lambda slot: int_divide(slot, _SLOTS_PER_LAYER) == layer
    )
    mosaic = F.flatten(
        F.zip_with(
            get_quadrants(_LEFT_QUARTERS), get_quadrants(_RIGHT_QUARTERS), hstack
        )
    )
    return F.coalesce(get_piece(_WHOLE), F.when(has_pieces, mosaic))


def _target_piece_indices(tile_index: Column, length: Column) -> Column:
    """Along one axis, return the indices of the pieces with a pixel centre inside the tile; null if there are none."""

    def to_working_pixel(native_pixel: Column) -> Column:
        return F.ceil(native_pixel * F.col("native_m") / F.col("pixel_m") - 0.5)

    start = to_working_pixel(tile_index * TILE_SIZE)
    end = to_working_pixel(tile_index * TILE_SIZE + length)
    return F.when(
        start < end,
        F.sequence(
            int_divide(start, F.col("side")), int_divide(end - 1, F.col("side"))
        ),
    )


def _source_pixel_indices(
    piece_index: Column, tile_index: Column, length: Column
) -> Column:
    """Along one axis, return the nearest source pixel index for each pixel of the piece; null past the tile's edge."""

    def nearest_source_index(offset: Column) -> Column:
        working_pixel = piece_index * F.col("side") + offset
        return (
            int_divide(
                (2 * working_pixel + 1) * F.col("pixel_m"), 2 * F.col("native_m")
            )
            - tile_index * TILE_SIZE
        )

    return F.transform(
        F.transform(indexes(F.col("side")), nearest_source_index),
        lambda index: F.when(index < length, index),
    )
