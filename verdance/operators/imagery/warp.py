"""Warp rasters from their UTM working grids onto the shared longitude and latitude grid."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import pixels
from verdance.grids import PIXELS_PER_DEGREE, TILE_SIZE
from verdance.operators.spatial.projection import (
    central_meridian,
    with_pixel_lon_lat,
    with_utm,
)
from verdance.scaling.staging import with_columns_no_pushdown

TARGET_PIXEL_COLUMNS = ("product_id", "y", "x", "source_y", "source_x")

# Lower bounds on grid metres per degree of latitude, and per degree of longitude at the equator.
_METRES_PER_DEGREE_NORTH = 110_500.0
_METRES_PER_DEGREE_EAST = 111_250.0
_BOUNDS_PADDING_FACTOR = 1.01


def with_tile_bounds(tiles: DataFrame) -> DataFrame:
    """Add a bounding box in degrees that fully contains each working-grid tile and is at most a few percent too wide."""
    with_centres = with_pixel_lon_lat(
        tiles, (F.col("tile_y") + 0.5) * TILE_SIZE, (F.col("tile_x") + 0.5) * TILE_SIZE
    )
    lon, lat = F.col("lon"), F.col("lat")
    convergence = F.abs(grid_convergence(lon, lat))
    half_extent_m = (
        F.col("pixel_m")
        * (TILE_SIZE / 2 * _BOUNDS_PADDING_FACTOR)
        * (F.cos(convergence) + F.sin(convergence))
    )
    dlon = half_extent_m / (_METRES_PER_DEGREE_EAST * F.cos(F.radians(lat)))
    dlat = half_extent_m / _METRES_PER_DEGREE_NORTH
    with_bounds = with_columns_no_pushdown(
        with_centres, xmin=lon - dlon, ymin=lat - dlat, xmax=lon + dlon, ymax=lat + dlat
    )
    return with_bounds.drop("lon", "lat")


def grid_convergence(lon: Column, lat: Column) -> Column:
    """Return the clockwise angle from true north to the row's UTM grid north, in radians."""
    return F.atan(F.tan(F.radians(lon - central_meridian())) * F.sin(F.radians(lat)))


def warp(tiles: DataFrame) -> DataFrame:
    """Return the tiles' :func:`target_pixels`, each with its nearest-neighbour value from ``cells`` as ``evi``."""
    return target_pixels(tiles).select(
        *TARGET_PIXEL_COLUMNS, F.get("cells", F.col("spot")).alias("evi")
    )


def warped_extents(tiles: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the bounding box of each product's unwrapped :func:`target_pixels`, aligned to shared-grid tiles.

    The box is given as ``top``, ``left``, ``height`` and ``width`` in pixels, followed by any ``extra_aggs``.
    """
    top = F.floor(pixels.latitude_to_y(F.max("ymax")) / TILE_SIZE)
    left = F.floor(pixels.longitude_to_x(F.min("xmin")) / TILE_SIZE)
    bottom = F.ceil(pixels.latitude_to_y(F.min("ymin")) / TILE_SIZE)
    right = F.ceil(pixels.longitude_to_x(F.max("xmax")) / TILE_SIZE)
    bounds = dict(top=top, left=left, height=bottom - top, width=right - left)
    pixel_bounds = (
        (value * TILE_SIZE).cast("int").alias(name) for name, value in bounds.items()
    )
    return with_tile_bounds(tiles).groupBy("product_id").agg(*pixel_bounds, *extra_aggs)


def wrap_antimeridian(x: Column, pixels_per_step: int = 1) -> Column:
    """Wrap a pixel or tile x index that may lie beyond the antimeridian back into the global grid."""
    return F.pmod(x, 360 * PIXELS_PER_DEGREE // pixels_per_step)


def target_pixels(tiles: DataFrame, wrap: bool = True) -> DataFrame:
    """Return one row per shared-grid pixel ``(y, x)`` whose centre falls in a tile, mapped by nearest neighbour.

    ``source_y`` and ``source_x`` identify the source pixel, and ``spot`` is that pixel's index in the tile.
    Each tile projects the target pixels in its bounding box back to UTM and keeps those that fall inside it. This
    assigns every target pixel to exactly one tile, with no gaps and no shuffle. If ``wrap`` is false, ``x`` continues
    past the antimeridian so that a scene crossing it stays contiguous.
    """
    y = F.col("y")
    x = F.col("x")
    pixel_m = F.col("pixel_m")
    candidates = (
        with_tile_bounds(tiles)
        .withColumn(
            "y",
            F.explode(
                pixels.pixel_indexes_between(
                    pixels.latitude_to_y(F.col("ymax")),
                    pixels.latitude_to_y(F.col("ymin")),
                )
            ),
        )
        .withColumn(
            "x",
            F.explode(
                pixels.pixel_indexes_between(
                    pixels.longitude_to_x(F.col("xmin")),
                    pixels.longitude_to_x(F.col("xmax")),
                )
            ),
        )
    )
    projected = with_columns_no_pushdown(
        with_utm(
            candidates, pixels.x_to_longitude(x + 0.5), pixels.y_to_latitude(y + 0.5)
        ),
        source_y=F.floor((F.col("origin_y") - F.col("northing")) / pixel_m).cast("int"),
        source_x=F.floor((F.col("easting") - F.col("origin_x")) / pixel_m).cast("int"),
    )
    source_y = F.col("source_y")
    source_x = F.col("source_x")
    is_in_tile = (F.floor(source_y / TILE_SIZE) == F.col("tile_y")) & (
        F.floor(source_x / TILE_SIZE) == F.col("tile_x")
    )
    position_columns = {
        "x": wrap_antimeridian(x) if wrap else x,
        "spot": pixels.index_in_tile(source_y, source_x),
    }
    return projected.filter(is_in_tile).withColumns(position_columns)
