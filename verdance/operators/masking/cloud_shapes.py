"""Cloud smoothing, buffering and connected-component labelling across tile and block boundaries.

The functions take tiles whose ``mask`` layer holds a class per pixel.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.grids import CLEAR, CLOUD, WATER
from verdance.kernels.canvas import (
    Canvas,
    neighbourhood_sum,
    squared_distance_transform,
)
from verdance.kernels.drainage import MIN_LEVEL
from verdance.operators.imagery.bands import TILE_KEY
from verdance.operators.imagery.blocks import (
    CostSurface,
    map_blocks,
    map_least_cost_paths,
    encode_pixel_ids,
    decode_pixel_id,
)
from verdance.sensors import SENSORS

CLOUD_BUFFER_M = 150
MAJORITY_THRESHOLD = 5
FINEST_PIXEL_M = min(sensor.pixel_m for sensor in SENSORS)
FRAGMENT_DDL = """
    product_id string, block_y int, block_x int, cloud bigint, runs array<struct<y: int, x: int, length: int>>"""

ClassReader = Callable[[Canvas], np.ndarray]


def given_classes(canvas: Canvas) -> np.ndarray:
    """Return a block's pixel classes from its ``mask`` layer, unmodified."""
    return canvas.layer("mask")


def cloud_cores(is_cloud: np.ndarray) -> np.ndarray:
    """Apply a 3x3 majority filter to a cloud mask to remove speckle and fill small holes."""
    return neighbourhood_sum(is_cloud) >= MAJORITY_THRESHOLD


def distance_to_mask_m(
    mask: np.ndarray, pixel_m: int, max_distance_m: float
) -> np.ndarray:
    """Return the Euclidean distance in metres to the nearest true pixel in ``mask``.

    Distances are exact up to ``max_distance_m``; beyond that they are only guaranteed to exceed it.
    """
    return (
        np.sqrt(squared_distance_transform(mask, int(max_distance_m // pixel_m)))
        * pixel_m
    )


def smooth_and_buffer(tiles: DataFrame, buffer_m: float = CLOUD_BUFFER_M) -> DataFrame:
    """Return the classified pixels within ``buffer_m`` of a cloud core, with ``is_core`` and ``distance_m``."""

    def buffer_block(canvas: Canvas) -> pa.Table:
        mask = canvas.layer("mask")
        interior = canvas.own()
        is_classified = (mask >= CLEAR) & (mask <= WATER)
        distance = distance_to_mask_m(
            is_classified & cloud_cores(mask == CLOUD),
            canvas.scalar("pixel_m"),
            buffer_m,
        )[interior]
        in_buffer = is_classified[interior] & (distance <= buffer_m)
        y, x = (axis[interior][in_buffer] for axis in canvas.coordinates())
        return canvas.rows(
            y=y, x=x, is_core=distance[in_buffer] == 0, distance_m=distance[in_buffer]
        )

    schema = "product_id string, y int, x int, is_core boolean, distance_m double"
    return map_blocks(
        tiles.select(*TILE_KEY, "pixel_m", "mask"),
        buffer_block,
        schema,
        int(buffer_m // FINEST_PIXEL_M) + 1,
    )


def cloud_fragments(tiles: DataFrame) -> DataFrame:
    """Label 8-connected clouds, returning one row per ``cloud`` and block with its pixels as horizontal ``runs``.

    A cloud's label is the ID of its first pixel. Each row covers at most one block, regardless of the cloud's size.
    """
    cloudy_tiles = tiles.filter(F.array_contains("mask", CLOUD)).select(
        *TILE_KEY, "mask"
    )
    return map_least_cost_paths(
        cloudy_tiles, [partial(cloud_terrain, given_classes)], label_runs, FRAGMENT_DDL
    )


def measure_clouds(fragments: DataFrame) -> DataFrame:
    """Aggregate fragments into one row per cloud with its first pixel, pixel count, bounds and centroid."""
    y, x, length = (F.col(name).cast("long") for name in ("y", "x", "length"))
    first_y, first_x = decode_pixel_id(F.col("cloud"))
    return (
        fragments.select("product_id", "cloud", F.inline("runs"))
        .groupBy("product_id", "cloud")
        .agg(
            first_y.alias("first_y"),
            first_x.alias("first_x"),
            F.sum(length).alias("n_pixels"),
            F.max("y").alias("max_y"),
            F.min("x").alias("min_x"),
            F.max(x + length - 1).cast("int").alias("max_x"),
            (F.sum(y * length) / F.sum(length)).alias("centre_y"),
            (F.sum((2 * x + length - 1) * length) / (2 * F.sum(length))).alias(
                "centre_x"
            ),
        )
    )


def cloud_terrain(read_classes: ClassReader, canvas: Canvas) -> CostSurface:
    """Build the cost surface that labels each cloud with its minimum pixel ID.

    Moving within a cloud is free, and the exit cost is the pixel's ID. Only top-left corners are used as exits,
    since no other pixel can have the minimum ID.
    """
    is_cloud = read_classes(canvas) == CLOUD
    is_corner = is_cloud.copy()
    is_corner[1:] &= ~is_cloud[:-1]
    is_corner[:, 1:] &= ~is_cloud[:, :-1]
    return CostSurface(
        is_cloud,
        np.full(canvas.shape, MIN_LEVEL),
        is_corner,
        encode_pixel_ids(*canvas.coordinates()),
    )


def label_runs(canvas: Canvas, labels: np.ndarray) -> pa.Table:
    """Run-length encode the block's labelled pixels, excluding the halo, as rows of :data:`FRAGMENT_DDL`.

    Pixels with different labels must not be horizontally adjacent.
    """
    interior = canvas.own()
    labels = labels[interior]
    run_edges = np.diff(labels != MIN_LEVEL, axis=1, prepend=False, append=False)
    edge_rows, edge_cols = np.nonzero(run_edges)
    row = edge_rows[::2]
    start = edge_cols[::2]
    length = edge_cols[1::2] - edge_cols[::2]
    order = np.argsort(labels[row, start], kind="stable")
    row = row[order]
    start = start[order]
    length = length[order]
    cloud_ids, run_offsets = np.unique(labels[row, start], return_index=True)
    y = row + canvas.top + interior[0].start
    x = start + canvas.left + interior[1].start
    runs = pa.StructArray.from_arrays([y, x, length], ["y", "x", "length"])
    block_columns = {
        name: np.full(len(cloud_ids), canvas.scalar(name))
        for name in ("block_y", "block_x")
    }
    return canvas.rows(
        **block_columns,
        cloud=cloud_ids,
        runs=pa.ListArray.from_arrays(np.append(run_offsets, len(runs)), runs),
    )
