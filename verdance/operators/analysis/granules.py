"""Granule operations on the shared grid: range masking, retiling, overviews, statistics and gap filling.

A *granule* is one product's EVI tiles. A value is *valid* if it lies in (0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.pixels import indexes, int_divide
from verdance.functions.radiometry import is_valid_evi
from verdance.grids import GRANULE_BLOCK_SIZE, NO_DATA, TILE_SIZE, TILE_CELLS
from verdance.kernels.canvas import Canvas, neighbourhood_sum
from verdance.operators.imagery.bands import TILE_KEY
from verdance.operators.imagery.blocks import map_blocks, pack_tiles
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import with_columns_no_pushdown

BLOCK_TABLE_OPTIONS = {"parquet.block.row.count.limit": "128"}
"""Keep Parquet row groups, and therefore read batches, small because a single block can hold a megabyte of values."""

_TILES_PER_BLOCK_SIDE = GRANULE_BLOCK_SIZE // TILE_SIZE


def is_complete_tile() -> Column:
    """Return whether an EVI tile's ``cells`` array has the expected length."""
    return F.array_size("cells").eqNullSafe(TILE_CELLS)


def distinct_complete_tiles(evi_tiles: DataFrame) -> DataFrame:
    """Drop incomplete tiles, which are treated as missing, and deduplicate the rest."""
    optional_keys = [
        name for name in ("sensor", "capture_date") if name in evi_tiles.columns
    ]
    return evi_tiles.filter(is_complete_tile()).dropDuplicates(
        ["tile_x", "tile_y", "product_id", *optional_keys]
    )


def mask_invalid_values(tiles: DataFrame) -> DataFrame:
    """Replace invalid values with null. Values are never clamped."""
    return with_columns_no_pushdown(
        tiles,
        cells=F.transform("cells", lambda value: F.when(is_valid_evi(value), value)),
    )


def explode_valid_values(tiles: DataFrame) -> DataFrame:
    """Explode tiles into one row per valid ``evi`` value, with its index within the tile as ``spot``."""
    other_columns = [name for name in tiles.columns if name != "cells"]
    return tiles.select(
        *other_columns, F.posexplode("cells").alias("spot", "evi")
    ).filter(is_valid_evi(F.col("evi")))


def pixels_to_tiles(pixels: DataFrame) -> DataFrame:
    """Assemble rows of ``product_id``, ``y``, ``x`` and ``evi`` into tiles, packing them before the shuffle."""

    def merge_cells(acc: Column, part: Column) -> Column:
        return F.zip_with(acc, part, lambda old, new: F.coalesce(old, new))

    parts = (
        pack_tiles(pixels, ["evi"])
        .groupBy(*TILE_KEY)
        .agg(F.collect_list("evi").alias("parts"))
    )
    cells = F.aggregate(
        F.slice("parts", 2, F.size("parts")), F.col("parts")[0], merge_cells
    )
    return with_columns_no_pushdown(parts, cells=cells).drop("parts")


def granule_extents(tiles: DataFrame) -> DataFrame:
    """Compute the bounding box of each granule's tiles as ``top``, ``left``, ``height`` and ``width`` in pixels."""
    top, left = F.min("tile_y"), F.min("tile_x")
    bounds = dict(
        top=top,
        left=left,
        height=F.max("tile_y") - top + 1,
        width=F.max("tile_x") - left + 1,
    )
    return tiles.groupBy("product_id").agg(
        *((value * TILE_SIZE).alias(name) for name, value in bounds.items())
    )


def statistics(tiles: DataFrame) -> DataFrame:
    """Compute the count, min, max, mean and population standard deviation of each granule's valid values.

    Granules with no valid values are omitted.
    """
    evi = F.col("evi").cast("double")
    return (
        explode_valid_values(tiles)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("n_valid"),
            F.min(evi).alias("min_evi"),
            F.max(evi).alias("max_evi"),
            F.avg(evi).alias("mean_evi"),
            F.stddev_pop(evi).alias("stddev_evi"),
        )
    )


def retile(tiles: DataFrame, extents: DataFrame) -> DataFrame:
    """Repack tiles into 512 by 512 blocks, indexed from the top-left corner of each product's extent.

    A block has ``h`` by ``w`` ``cells`` in row-major order, with nulls for missing tiles. Blocks with no tiles are
    omitted. ``extents`` has the schema returned by :func:`granule_extents`.
    """
    tile_row = F.col("tile_y") - int_divide(F.col("top"), TILE_SIZE)
    tile_col = F.col("tile_x") - int_divide(F.col("left"), TILE_SIZE)
    block_y = int_divide(tile_row, _TILES_PER_BLOCK_SIDE)
    block_x = int_divide(tile_col, _TILES_PER_BLOCK_SIDE)
    index_in_block = (
        tile_row % _TILES_PER_BLOCK_SIDE * _TILES_PER_BLOCK_SIDE
        + tile_col % _TILES_PER_BLOCK_SIDE
    )
    tiles_with_extent = lookup_join(
        tiles,
        extents.select("product_id", "top", "left", "height", "width"),
        ["product_id"],
    )
    blocks = tiles_with_extent.groupBy(
        "product_id",
        block_y.alias("block_y"),
        block_x.alias("block_x"),
        F.least(
            F.col("height") - block_y * GRANULE_BLOCK_SIZE, F.lit(GRANULE_BLOCK_SIZE)
        ).alias("h"),
        F.least(
            F.col("width") - block_x * GRANULE_BLOCK_SIZE, F.lit(GRANULE_BLOCK_SIZE)
        ).alias("w"),
    ).agg(
        F.map_from_entries(F.collect_list(F.struct(index_in_block, "cells"))).alias(
            "tiles"
        )
    )

    def tile_indexes(size_column: str) -> Column:
        return indexes(int_divide(F.col(size_column) + TILE_SIZE - 1, TILE_SIZE))

    def get_tile_row(row_index: Column) -> Column:
        null_tile = F.array_repeat(F.lit(None).cast("float"), TILE_CELLS)
        return F.transform(
            tile_indexes("w"),
            lambda i: F.coalesce(
                F.try_element_at("tiles", row_index * _TILES_PER_BLOCK_SIDE + i),
                null_tile,
            ),
        )

    def to_pixel_rows(row_tiles: Column) -> Column:
        def get_pixel_row(i: Column) -> Column:
            return F.slice(
                F.flatten(
                    F.transform(
                        row_tiles,
                        lambda cells: F.slice(cells, i * TILE_SIZE + 1, TILE_SIZE),
                    )
                ),
                1,
                F.col("w"),
            )

        return F.transform(indexes(TILE_SIZE), get_pixel_row)

    pixel_rows = F.flatten(
        F.transform(F.transform(tile_indexes("h"), get_tile_row), to_pixel_rows)
    )
    return with_columns_no_pushdown(
        blocks, cells=F.flatten(F.slice(pixel_rows, 1, F.col("h")))
    ).drop("tiles")


def explode_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per non-null ``evi`` value, with its ``line`` and ``column`` within the block."""
    position, width = F.col("position"), F.col("w")
    values = blocks.select("*", F.posexplode("cells").alias("position", "evi")).filter(
        F.col("evi").isNotNull()
    )
    return values.drop("cells").withColumns(
        {"line": int_divide(position, width), "column": position % width}
    )


def unpack_blocks(blocks: DataFrame, extents: DataFrame) -> DataFrame:
    """Unpack the output of :func:`retile` into one row per value, with its ``y`` and ``x`` on the shared grid."""
    values = explode_blocks(
        lookup_join(blocks, extents.select("product_id", "top", "left"), ["product_id"])
    )
    y = F.col("top") + F.col("block_y") * GRANULE_BLOCK_SIZE + F.col("line")
    x = F.col("left") + F.col("block_x") * GRANULE_BLOCK_SIZE + F.col("column")
    return values.select("product_id", y.alias("y"), x.alias("x"), "evi")


def block_checksums(blocks: DataFrame) -> DataFrame:
    """Compute each block's non-null value count and a position-weighted ``checksum`` that detects misplaced values."""
    values = blocks.select("*", F.posexplode("cells").alias("position", "evi"))
    weighted = F.col("evi").cast("double") * (1 + F.col("position") % 1009)
    return values.groupBy("product_id", "block_y", "block_x", "h", "w").agg(
        F.count("evi").alias("n_valid"),
        F.coalesce(F.sum(weighted), F.lit(0.0)).alias("checksum"),
    )


def build_pyramid(blocks: DataFrame, factors: Sequence[int]) -> DataFrame:
    """Downsample each block by each ``factor``, sampling the full-resolution pixel at the centre of every cell.

    The factors divide the block size, so each block produces its own part of every level without a shuffle.
    """
    factor, width = F.col("factor"), F.col("w")

    def sample_indexes(length: Column) -> Column:
        n_cells = int_divide(length + factor - 1, factor)
        return F.transform(
            indexes(n_cells),
            lambda cell: F.least(cell * factor + int_divide(factor, 2), length - 1),
        )

    def sample_row(row_offset: Column) -> Column:
        return F.transform(
            "columns", lambda column: F.get("cells", row_offset + column)
        )

    levels = with_columns_no_pushdown(
        blocks.withColumn("factor", F.explode(F.lit(list(factors)))),
        starts=F.transform(
            sample_indexes(F.col("h")), lambda row_index: row_index * width
        ),
        columns=sample_indexes(width),
    )
    cells = F.when(factor == 1, F.col("cells")).otherwise(
        F.flatten(F.transform("starts", sample_row))
    )
    downsampled = with_columns_no_pushdown(
        levels, h=F.size("starts"), w=F.size("columns"), cells=cells
    )
    return downsampled.select(
        "product_id", "factor", "block_y", "block_x", "h", "w", "cells"
    )


def explode_pyramid(levels: DataFrame) -> DataFrame:
    """Explode :func:`build_pyramid` output into one row per value, with its ``cell_y`` and ``cell_x`` within the level."""
    block_size = int_divide(F.lit(GRANULE_BLOCK_SIZE), F.col("factor"))
    cell_y = F.col("block_y") * block_size + F.col("line")
    cell_x = F.col("block_x") * block_size + F.col("column")
    return explode_blocks(levels).select(
        "product_id", "factor", cell_y.alias("cell_y"), cell_x.alias("cell_x"), "evi"
    )


def fill_gaps(tiles: DataFrame, steps: int = 3) -> DataFrame:
    """Fill no-data gaps from the edges inward, one pixel per step, with the mean of valid or already filled neighbours.

    Returns one row per gap pixel with its ``evi`` and the step number as ``filled_in``; both are null if the pixel
    remains unfilled. Cloud pixels are neither filled nor used as neighbours.
    """

    def fill_block(canvas: Canvas) -> pa.Table:
        cells = canvas.layer("cells")
        is_gap = cells == NO_DATA
        has_value = (cells > 0) & (cells <= 1)
        values, fill_step = np.where(has_value, cells, 0.0), np.zeros(
            cells.shape, np.int32
        )
        for step in range(1, steps + 1):
            n_neighbours = neighbourhood_sum(has_value)
            is_fillable = is_gap & ~has_value & (n_neighbours > 0)
            values[is_fillable] = (
                neighbourhood_sum(values)[is_fillable] / n_neighbours[is_fillable]
            )
            fill_step[is_fillable] = step
            has_value |= is_fillable
        interior = canvas.own()
        y, x, fill_step, values = (
            array[interior][is_gap[interior]]
            for array in (*canvas.coordinates(), fill_step, values)
        )
        is_unfilled = fill_step == 0
        return canvas.rows(
            y=y,
            x=x,
            filled_in=pa.array(fill_step, mask=is_unfilled),
            evi=pa.array(values, mask=is_unfilled),
        )

    schema = "product_id string, y int, x int, filled_in int, evi double"
    return map_blocks(
        tiles.select(*TILE_KEY, "cells"), fill_block, schema, margin=steps
    )
