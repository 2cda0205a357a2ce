"""Convert between Arrow tile rows and NumPy arrays for neighbourhood operations. NaN represents null."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from verdance.grids import TILE_SIZE, TILE_CELLS


class Canvas:
    """A mosaic of the tiles in one block of one product, including the surrounding halo.

    Arrays span only the bounding box of the input tiles. ``top`` and ``left`` are its origin in raster coordinates.
    """

    def __init__(self, tiles: pa.Table, block_size_pixels: int):
        self._tiles = tiles
        self._block_pixels = block_size_pixels
        self._corners = [
            tiles[name].to_numpy().astype(np.int64) * TILE_SIZE
            for name in ("tile_y", "tile_x")
        ]
        self.top, self.left = (int(corner.min()) for corner in self._corners)
        self.shape = tuple(int(np.ptp(corner)) + TILE_SIZE for corner in self._corners)

    def scalar(self, column: str):
        """Return the value of a column that is constant across all tiles."""
        return self._tiles[column][0].as_py()

    def layer(self, column: str) -> np.ndarray:
        """Assemble an array column into a raster. Rows for the same tile are merged by maximum, ignoring NaN."""
        arrays = self._tiles[column].combine_chunks()
        lengths = pc.list_value_length(arrays).fill_null(0).to_numpy()
        cells = np.full((len(arrays), TILE_CELLS), np.nan)
        cells[np.arange(TILE_CELLS) < lengths[:, None]] = arrays.flatten().to_numpy(
            zero_copy_only=False
        )
        raster = np.full(self.shape, np.nan)
        rows = (self._corners[0] - self.top) // TILE_SIZE
        columns = (self._corners[1] - self.left) // TILE_SIZE
        np.fmax.at(
            _tile_view(raster), (rows, columns), cells.reshape(-1, TILE_SIZE, TILE_SIZE)
        )
        return raster

    def own(self, overlap: int = 0) -> tuple[slice, slice]:
        """Return slices selecting the block without its halo, extended down and right by ``overlap`` pixels."""
        size = self._block_pixels
        starts = (
            self.scalar("block_y") * size - self.top,
            self.scalar("block_x") * size - self.left,
        )
        rows, columns = (
            slice(max(start, 0), max(start + size + overlap, 0)) for start in starts
        )
        return rows, columns

    def coordinates(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the raster row and column of every pixel."""
        y, x = np.indices(self.shape)
        return y + self.top, x + self.left

    def rows(self, **columns) -> pa.Table:
        """Build a result table from the given columns and this block's ``product_id``."""
        n_rows = len(next(iter(columns.values())))
        return pa.table(
            {"product_id": pa.repeat(self._tiles["product_id"][0], n_rows), **columns}
        )

    def own_tiles(self, **rasters: np.ndarray) -> pa.Table:
        """Crop the halo from the rasters and split them into tiles, dropping empty tiles."""
        interior = self.own()
        tile_y, tile_x, cells = split_into_tiles(
            *(raster[interior] for raster in rasters.values())
        )
        first_y = (self.top + interior[0].start) // TILE_SIZE
        first_x = (self.left + interior[1].start) // TILE_SIZE
        return self.rows(
            tile_y=tile_y + first_y,
            tile_x=tile_x + first_x,
            **dict(zip(rasters, cells)),
        )


def split_into_tiles(
    *rasters: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, list[pa.Array]]:
    """Return the indices of tiles where any raster has data, and each raster's cells for those tiles."""
    is_null = np.logical_and.reduce([np.isnan(raster) for raster in rasters])
    tile_y, tile_x = np.nonzero(~_tile_view(is_null).all(axis=(2, 3)))
    return (
        tile_y,
        tile_x,
        [tiles_to_list_array(_tile_view(raster)[tile_y, tile_x]) for raster in rasters],
    )


def tiles_to_list_array(cells: np.ndarray) -> pa.Array:
    """Convert full tiles to an Arrow list array with one list per tile."""
    offsets = np.arange(0, cells.size + 1, TILE_CELLS, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, pa.array(cells.ravel(), from_pandas=True))


def neighbourhood_sum(raster: np.ndarray) -> np.ndarray:
    """Sum the 3x3 window around each pixel, with zero padding at the edges."""
    horizontal_sum = sum(
        shifted
        for _, shifted in _iter_shifted(raster.astype(float), 1, axis=1, outside=0)
    )
    return sum(
        shifted for _, shifted in _iter_shifted(horizontal_sum, 1, axis=0, outside=0)
    )


def squared_distance_transform(mask: np.ndarray, radius: int) -> np.ndarray:
    """Return the squared pixel distance to the nearest true pixel: exact within ``radius``, an upper bound beyond."""
    squared_distances = np.where(mask, 0.0, np.inf)
    for axis in (0, 1):
        nearest = squared_distances
        for offset, shifted in _iter_shifted(
            squared_distances, radius, axis, outside=np.inf
        ):
            nearest = np.minimum(nearest, shifted + offset * offset)
        squared_distances = nearest
    return squared_distances


def _iter_shifted(
    raster: np.ndarray, radius: int, axis: int, outside: float
) -> Iterator[tuple[int, np.ndarray]]:
    lines = raster.swapaxes(0, axis)
    padded = np.full((len(lines) + 2 * radius, lines.shape[1]), outside, dtype=float)
    padded[radius : radius + len(lines)] = lines
    for start in range(2 * radius + 1):
        yield start - radius, padded[start : start + len(lines)].swapaxes(0, axis)


def _tile_view(raster: np.ndarray) -> np.ndarray:
    """Return a view indexed by tile row, tile column, pixel row and pixel column."""
    return raster.reshape(
        raster.shape[0] // TILE_SIZE, TILE_SIZE, raster.shape[1] // TILE_SIZE, TILE_SIZE
    ).swapaxes(1, 2)
