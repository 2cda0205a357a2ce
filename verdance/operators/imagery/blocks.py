"""Run neighbourhood operations over rasters of any size, one fixed-size block per group.

A block is a square with ``spark.verdance.blockTiles`` tiles per side (16 by default, which is 256 pixels). Results
never depend on that setting.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from verdance.grids import TILE_SIZE, TILE_CELLS
from verdance.kernels.canvas import Canvas, tiles_to_list_array
from verdance.kernels.drainage import (
    MIN_LEVEL,
    build_drainage_forest,
    reduce_to_outlet_edges,
)
from verdance.scaling.connectivity import (
    EDGE_DDL,
    OUTLET,
    TIER_BITS,
    compute_minimax_levels,
)
from verdance.scaling.staging import materialize, repartition_by_keys

BLOCK_TILES_CONF = "spark.verdance.blockTiles"
BLOCK_KEY = ("product_id", "block_y", "block_x")
TILE_DDL = "product_id string, tile_y int, tile_x int"

_X_BITS = 32


class CostSurface(NamedTuple):
    """Masks of the pixels that paths can cross and exit from, with the corresponding ``cost`` and ``exit_cost``."""

    passable: np.ndarray
    cost: np.ndarray
    has_exit: np.ndarray
    exit_cost: np.ndarray


def materialize_blocks(
    tiles: DataFrame, margin: int, *interior_columns: str
) -> DataFrame:
    """Partition tiles by block, with a halo of ``margin`` pixels, and materialize the result.

    This module's operators accept the result in place of tiles, and then shuffle only the rows sent from other blocks.
    They must not need a wider margin. The ``interior_columns`` are set to null in the halo.
    """
    tiles_per_side = block_size_pixels(tiles) // TILE_SIZE
    in_block_y, in_block_x = (
        F.floor(F.col(f"tile_{axis}") / tiles_per_side) == F.col(f"block_{axis}")
        for axis in "yx"
    )
    assigned = _assign_to_blocks(tiles, margin).withColumns(
        {n: F.when(in_block_y & in_block_x, F.col(n)) for n in interior_columns}
    )
    return materialize(
        repartition_by_keys(assigned, *BLOCK_KEY).sortWithinPartitions(*BLOCK_KEY),
        as_dealt=True,
    )


def map_blocks(
    tiles: DataFrame, step: Callable[[Canvas], pa.Table], schema: str, margin: int
) -> DataFrame:
    """Apply ``step`` to each block, including a halo of the tiles within ``margin`` pixels of it."""
    size = block_size_pixels(tiles)
    arrow_schema = _arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return step(Canvas(group, size)).cast(arrow_schema)

    return _group_by_block(_assign_to_blocks(tiles, margin)).applyInArrow(apply, schema)


def map_blocks_with_rows(
    tiles: DataFrame,
    side_input: DataFrame,
    step: Callable[[Canvas, pa.Table], pa.Table],
    schema: str,
    margin: int = 0,
) -> DataFrame:
    """Like :func:`map_blocks`, also passing the ``side_input`` rows that have the same block key."""
    size = block_size_pixels(tiles)

    def apply(group: pa.Table, side_rows: pa.Table) -> pa.Table:
        return step(Canvas(group, size), side_rows)

    return cogroup_blocks(_assign_to_blocks(tiles, margin), side_input, apply, schema)


def cogroup_blocks(
    left_df: DataFrame,
    right_df: DataFrame,
    step: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup two DataFrames by block key and apply ``step`` to each block that has rows in ``left_df``."""
    arrow_schema = _arrow_schema(schema)

    def apply(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return (
            step(left_group, right_group).cast(arrow_schema)
            if left_group.num_rows
            else arrow_schema.empty_table()
        )

    # Both sides may derive from the same DataFrame; re-aliasing avoids ambiguous column references.
    right_df = right_df.select(*(F.col(name).alias(name) for name in right_df.columns))
    return (
        _group_by_block(left_df)
        .cogroup(_group_by_block(right_df))
        .applyInArrow(apply, schema)
    )


def map_least_cost_paths(
    tiles: DataFrame,
    surface_builders: Sequence[Callable[[Canvas], CostSurface]],
    step: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Call ``step`` with each block and, per cost surface, every pixel's eight-connected minimax cost to an exit.

    Paths may cross any number of blocks: adjacent blocks share one line of pixels, their *seam*. Each block is first
    reduced to the edges between its seam pixels. That much smaller graph is solved across blocks, and the seam levels
    are then propagated to each block's interior. Tiles are read twice regardless of the number of cost surfaces.
    """
    size = block_size_pixels(tiles)

    def build_graphs(canvas: Canvas) -> Iterator[tuple[int, _PixelGraph]]:
        return enumerate(
            _PixelGraph(canvas, build_surface(canvas), size)
            for build_surface in surface_builders
        )

    def build_seam_edges(canvas: Canvas) -> pa.Table:
        tables = []
        for surface_id, graph in build_graphs(canvas):
            a, b, weight = graph.seam_links()
            keys = dict(
                terrain=surface_id,
                region_y=canvas.scalar("block_y"),
                region_x=canvas.scalar("block_x"),
            )
            keys = {name: np.full(len(a), value) for name, value in keys.items()}
            tables.append(
                canvas.rows(
                    **keys,
                    a=a,
                    a_tier=_tier(a, size),
                    b=b,
                    b_tier=_tier(b, size),
                    weight=weight,
                )
            )
        return pa.concat_tables(tables)

    def solve_block(canvas: Canvas, seams: pa.Table) -> pa.Table:
        levels = (
            graph.levels(seams.filter(pc.equal(seams["terrain"], surface_id)))
            for surface_id, graph in build_graphs(canvas)
        )
        return step(canvas, *levels)

    edges = map_blocks(
        tiles,
        build_seam_edges,
        f"product_id string, terrain int, {EDGE_DDL}",
        margin=TILE_SIZE,
    )
    y, x = decode_pixel_id(F.col("node"))
    seams = addressed(
        compute_minimax_levels(edges, ["product_id", "terrain"], first_tier=1),
        y - 1,
        x - 1,
        y,
        x,
    )
    return map_blocks_with_rows(tiles, seams, solve_block, schema, margin=TILE_SIZE)


def addressed(
    df: DataFrame, top: Column, left: Column, bottom: Column, right: Column
) -> DataFrame:
    """Replicate each row to every block that intersects its pixel bounding box (bounds inclusive)."""
    size = block_size_pixels(df)

    def explode_block_range(first: Column, last: Column) -> Column:
        first = F.greatest(first, F.lit(0))
        last = F.floor(last / size).cast("int")
        return F.explode(
            F.when(last >= 0, F.sequence(F.floor(first / size).cast("int"), last))
        )

    return df.withColumn("block_y", explode_block_range(top, bottom)).withColumn(
        "block_x", explode_block_range(left, right)
    )


def pack_tiles(
    pixels: DataFrame, layers: Sequence[str], carried: Sequence[str] = ()
) -> DataFrame:
    """Pack pixel rows back into tiles within each partition, without a shuffle.

    A tile may be split across several output rows. Duplicate pixels are allowed, and a null never overwrites a value.
    The ``carried`` columns must be constant within a tile and are passed through as scalars.
    """
    dtypes = dict(pixels.dtypes)
    array_fields = (f"{name} array<{dtypes[name]}>" for name in layers)
    schema = ", ".join(
        [TILE_DDL, *array_fields, *(f"{name} {dtypes[name]}" for name in carried)]
    )
    arrow_schema = _arrow_schema(schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (batch for batch in batches if batch.num_rows):
            product_codes = pc.dictionary_encode(batch["product_id"]).indices.to_numpy()
            (tile_y, row), (tile_x, col) = (
                np.divmod(batch[name].to_numpy(), TILE_SIZE) for name in "yx"
            )
            key_parts = [part - part.min() for part in (product_codes, tile_y, tile_x)]
            keys = np.ravel_multi_index(
                key_parts, [part.max() + 1 for part in key_parts]
            )
            _, first, tile_index = np.unique(
                keys, return_index=True, return_inverse=True
            )
            columns = {
                "product_id": batch["product_id"].take(first),
                "tile_y": tile_y[first],
                "tile_x": tile_x[first],
            }
            for name in layers:
                cells = np.full(len(first) * TILE_CELLS, np.nan)
                has_value = batch[name].is_valid().to_numpy(zero_copy_only=False)
                cells[(tile_index * TILE_CELLS + row * TILE_SIZE + col)[has_value]] = (
                    batch[name].drop_null()
                )
                columns[name] = tiles_to_list_array(cells)
            yield pa.record_batch(
                columns | {name: batch[name].take(first) for name in carried}
            ).cast(arrow_schema)

    return pixels.select("product_id", "y", "x", *layers, *carried).mapInArrow(
        pack_batches, schema
    )


def block_size_pixels(df: DataFrame) -> int:
    """Return the configured side length of a block in pixels."""
    return int(df.sparkSession.conf.get(BLOCK_TILES_CONF, "16")) * TILE_SIZE


def encode_pixel_ids(y: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Encode pixel coordinates as integer IDs that sort in row-major order."""
    return (y << _X_BITS) | x


def decode_pixel_id(pixel_id: Column) -> tuple[Column, Column]:
    """Decode an ID from :func:`encode_pixel_ids` into ``(y, x)``."""
    return F.shiftright(pixel_id, _X_BITS).cast("int"), pixel_id.bitwiseAND(
        2**_X_BITS - 1
    ).cast("int")


class _PixelGraph:
    """Graph of the passable pixels in a block and its seams, with edges between neighbours. Node 0 is the outlet."""

    def __init__(self, canvas: Canvas, terrain: CostSurface, size: int):
        self._is_node = np.zeros(canvas.shape, bool)
        window = canvas.own(overlap=1)
        self._is_node[window] = terrain.passable[window]
        y, x = (axis[self._is_node] for axis in canvas.coordinates())
        self._ids = np.concatenate([[OUTLET], encode_pixel_ids(y, x)])
        self._is_exit = np.concatenate(
            [[True], ((y % size == 0) & (y > 0)) | ((x % size == 0) & (x > 0))]
        )
        self._terrain = terrain

    def seam_links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Reduce the block to weighted edges among its seam pixels and the outlet."""
        if not self._is_exit[1:].any():
            return (self._ids[:0],) * 3
        edges = self._links()
        a, b, weight = reduce_to_outlet_edges(
            *edges, build_drainage_forest(*edges, self._is_exit)
        )
        return self._ids[a], self._ids[b], weight

    def levels(self, seam_levels: pa.Table) -> np.ndarray:
        """Compute every node's minimax level from the levels of the seam pixels."""
        exit_levels = np.full(len(self._ids), MIN_LEVEL)
        exit_levels[np.searchsorted(self._ids, seam_levels["node"].to_numpy())] = (
            seam_levels["level"].to_numpy()
        )
        drainage = build_drainage_forest(*self._links(), self._is_exit)
        levels = np.full(self._is_node.shape, MIN_LEVEL)
        levels[self._is_node] = np.maximum(drainage.level, exit_levels[drainage.exit])[
            1:
        ]
        return levels

    def _links(self) -> tuple[np.ndarray, ...]:
        node_index = np.zeros(self._is_node.shape, np.int64)
        node_index[self._is_node] = np.arange(1, len(self._ids))
        cost = self._terrain.cost
        has_exit = self._is_node & self._terrain.has_exit
        edges = [
            (
                node_index[has_exit],
                np.zeros(has_exit.sum(), np.int64),
                self._terrain.exit_cost[has_exit],
            )
        ]
        head = slice(None, -1)
        tail = slice(1, None)
        full = slice(None)
        east = ((full, head), (full, tail))
        south = ((head, full), (tail, full))
        for src, dst in (
            east,
            south,
            ((head, head), (tail, tail)),
            ((head, tail), (tail, head)),
        ):
            has_edge = self._is_node[src] & self._is_node[dst]
            edges.append(
                (
                    node_index[src][has_edge],
                    node_index[dst][has_edge],
                    np.maximum(cost[src], cost[dst])[has_edge],
                )
            )
        return tuple(map(np.concatenate, zip(*edges)))


def _tier(ids: np.ndarray, size: int) -> np.ndarray:
    """Return, for each seam pixel, the first tier at which all the blocks that share it lie in one region."""
    differing_bits = np.zeros(len(ids), np.int64)
    for position in (ids >> _X_BITS, ids & (2**_X_BITS - 1)):
        differing_bits |= (np.maximum(position - 1, 0) // size) ^ (
            np.maximum(position, 0) // size
        )
    return -(-np.frexp(differing_bits)[1] // TIER_BITS)


def _assign_to_blocks(tiles: DataFrame, margin: int) -> DataFrame:
    if set(BLOCK_KEY) <= set(tiles.columns):
        return tiles
    halo = math.ceil(margin / TILE_SIZE) * TILE_SIZE
    top = F.col("tile_y") * TILE_SIZE
    left = F.col("tile_x") * TILE_SIZE
    return addressed(tiles, top - halo, left - halo, top + halo, left + halo)


def _group_by_block(df: DataFrame) -> GroupedData:
    return repartition_by_keys(df, *BLOCK_KEY).groupBy(*BLOCK_KEY)


def _arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))
