"""Resample the shared grid into a Web Mercator tile, and downsample that tile to lower zoom levels."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from verdance.grids import MAP_TILE_SIZE, PIXELS_PER_DEGREE, TILE_SIZE


class MapTile(NamedTuple):
    """A sparse map tile holding the row-major index (``spots``), sample count and mean EVI of each non-null pixel."""

    zoom: int
    tile_y: int
    tile_x: int
    spots: np.ndarray
    n_values: np.ndarray
    evi: np.ndarray


def sample(
    zoom: int,
    tile_y: int,
    tile_x: int,
    grid_rows: np.ndarray,
    grid_cols: np.ndarray,
    cells: np.ndarray,
) -> MapTile:
    """Build a map tile by nearest-neighbour sampling of the shared-grid tiles at ``grid_rows`` and ``grid_cols``."""
    world_y, world_x = (
        (tile * MAP_TILE_SIZE + np.arange(MAP_TILE_SIZE) + 0.5)
        / (MAP_TILE_SIZE << zoom)
        for tile in (tile_y, tile_x)
    )
    latitudes = np.degrees(np.arctan(np.sinh(np.pi * (1 - 2 * world_y))))
    y, x = (
        np.floor(degrees * PIXELS_PER_DEGREE).astype(np.int64)
        for degrees in (90 - latitudes, 360 * world_x)
    )
    values = np.full((MAP_TILE_SIZE, MAP_TILE_SIZE), np.nan)
    for row, col, source_tile in zip(
        grid_rows, grid_cols, cells.reshape(-1, TILE_SIZE, TILE_SIZE)
    ):
        y_slice, x_slice = (
            slice(*np.searchsorted(coords, [n * TILE_SIZE, (n + 1) * TILE_SIZE]))
            for coords, n in ((y, row), (x, col))
        )
        values[y_slice, x_slice] = source_tile[
            np.ix_(y[y_slice] % TILE_SIZE, x[x_slice] % TILE_SIZE)
        ]
    indices = np.flatnonzero(~np.isnan(values))
    return MapTile(
        zoom,
        tile_y,
        tile_x,
        indices,
        np.ones(len(indices), np.int64),
        values.ravel()[indices],
    )


def iter_overview_tiles(tile: MapTile, min_zoom: int) -> Iterator[MapTile]:
    """Yield a tile's contribution to its ancestor tile at each lower zoom level, down to ``min_zoom``."""
    order = np.argsort(tile.spots)
    indices = tile.spots[order]
    counts = tile.n_values[order]
    totals = (tile.n_values * tile.evi)[order]
    tile_y, tile_x = tile.tile_y, tile.tile_x
    for zoom in range(tile.zoom - 1, min_zoom - 1, -1):
        (tile_y, quadrant_y), (tile_x, quadrant_x), (y, x) = (
            divmod(tile_y, 2),
            divmod(tile_x, 2),
            np.divmod(indices, MAP_TILE_SIZE),
        )
        parent_indices = (y + quadrant_y * MAP_TILE_SIZE) // 2 * MAP_TILE_SIZE + (
            x + quadrant_x * MAP_TILE_SIZE
        ) // 2
        indices, inverse = np.unique(parent_indices, return_inverse=True)
        counts = np.bincount(inverse, counts).astype(np.int64)
        totals = np.bincount(inverse, totals)
        yield MapTile(zoom, tile_y, tile_x, indices, counts, totals / counts)
