"""Pixel coordinates within tiles and on the shared grid. Tile conversions require ``tile_y`` and ``tile_x`` columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.grids import PIXELS_PER_DEGREE, TILE_SIZE, TILE_CELLS

_WORD_BITS = 64


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor)).cast("int")


def indexes(count: Column | int) -> Column:
    """Return the array of integers from 0 to ``count - 1``. ``count`` must be positive."""
    return F.sequence(F.lit(0), F.lit(count - 1))


def pixel_y(pixel_index: Column) -> Column:
    """Convert a flat index within the tile to the pixel's y coordinate on the grid."""
    return F.col("tile_y") * TILE_SIZE + int_divide(pixel_index, TILE_SIZE)


def pixel_x(pixel_index: Column) -> Column:
    """Convert a flat index within the tile to the pixel's x coordinate on the grid."""
    return F.col("tile_x") * TILE_SIZE + pixel_index % TILE_SIZE


def index_in_tile(y: Column, x: Column) -> Column:
    """Convert a pixel's grid coordinates to its flat index within the tile."""
    return (
        (y - F.col("tile_y") * TILE_SIZE) * TILE_SIZE + x - F.col("tile_x") * TILE_SIZE
    )


def pack_bitmask(
    cells: Column | str, condition: Callable[[Column], Column]
) -> list[Column]:
    """Pack a tile into a bitmask of four 64-bit words, setting the bit of each pixel that satisfies ``condition``."""

    def append_bit(acc: Column, value: Column) -> Column:
        return F.shiftleft(acc, 1).bitwiseOR(F.when(condition(value), 1).otherwise(0))

    chunks = (
        F.reverse(F.slice(cells, offset + 1, _WORD_BITS))
        for offset in range(0, TILE_CELLS, _WORD_BITS)
    )
    return [F.aggregate(chunk, F.lit(0).cast("long"), append_bit) for chunk in chunks]


def is_bit_set(words: Column | str, pixel_index: Column) -> Column:
    """Return whether a pixel's bit is set in an array of words from :func:`pack_bitmask`."""
    return (
        F.getbit(
            F.get(words, int_divide(pixel_index, _WORD_BITS)), pixel_index % _WORD_BITS
        )
        == 1
    )


def x_to_longitude(x: Column) -> Column:
    """Convert a shared-grid x coordinate to longitude. A pixel's centre is at its index plus 0.5."""
    return x / PIXELS_PER_DEGREE - 180


def y_to_latitude(y: Column) -> Column:
    """Convert a shared-grid y coordinate to latitude."""
    return 90 - y / PIXELS_PER_DEGREE


def longitude_to_x(lon: Column) -> Column:
    """Convert a longitude to a shared-grid x coordinate."""
    return (lon + 180) * PIXELS_PER_DEGREE


def latitude_to_y(lat: Column) -> Column:
    """Convert a latitude to a shared-grid y coordinate."""
    return (90 - lat) * PIXELS_PER_DEGREE


def pixel_indexes_between(low: Column, high: Column) -> Column:
    """Return the indexes of the pixels whose centres lie in ``[low, high]``, or null if there are none."""
    first = F.ceil(low - 0.5).cast("int")
    last = F.floor(high - 0.5).cast("int")
    return F.when(first <= last, F.sequence(first, last))
