"""Per-pixel sun and view angles. Azimuths are measured clockwise from true north."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.pixels import int_divide
from verdance.functions.solar import subsolar_point, sun_direction
from verdance.grids import TILE_SIZE
from verdance.operators.imagery.bands import (
    GEOREFERENCE,
    TILE_KEY,
    explode_stack_pixels,
)
from verdance.operators.imagery.warp import grid_convergence
from verdance.operators.spatial.projection import with_pixel_lon_lat
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sources.landsat_metadata import (
    acquisition_date,
    centre_time_seconds,
    mtl_number,
)
from verdance.sources.sentinel_metadata import SUN
from verdance.sources.tables import SCHEMAS, empty_table

# Orbital parameters shared by Landsat-7 and Landsat-8, and the mean radius of the Earth.
_INCLINATION = math.radians(98.2)
_ALTITUDE_M, _ORBITS_PER_DAY = 705_000.0, 233 / 16
_EARTH_RADIUS_M = 6_371_000.0


def imaged_pixels(stack: DataFrame) -> DataFrame:
    """Explode a stack into pixels, keeping those with a non-null ``red`` value."""
    return explode_stack_pixels(stack, ["red"]).filter(F.col("red").isNotNull())


def landsat_sun_angles(stack: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute ``sun_zenith`` and ``sun_azimuth`` per imaged pixel, for scenes whose MTL has an acquisition time."""
    pixels = with_sun_angles(imaged_pixels(join_subsolar_point(stack, metadata)))
    return pixels.select("product_id", "y", "x", "sun_zenith", "sun_azimuth")


def add_subsolar_point(metadata: DataFrame) -> DataFrame:
    """Add the subsolar point (``sun_lon``, ``sun_lat``) at each MTL's acquisition time; null if the time is invalid."""
    sun_lon, sun_lat = subsolar_point(F.col("day"), F.col("seconds"))
    with_times = with_columns_no_pushdown(
        metadata, day=acquisition_date(), seconds=centre_time_seconds()
    )
    return with_columns_no_pushdown(with_times, sun_lon=sun_lon, sun_lat=sun_lat)


def join_subsolar_point(
    stack: DataFrame, metadata: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each scene's ``sun_lon`` and ``sun_lat`` to its tiles. An inner join drops scenes without a valid time."""
    subsolar_points = (
        add_subsolar_point(metadata).select("product_id", "sun_lon", "sun_lat").dropna()
    )
    return lookup_join(stack, subsolar_points, ["product_id"], how)


def with_sun_elevation_coefficients(stack: DataFrame, metadata: DataFrame) -> DataFrame:
    """Add the samples :func:`sin_sun_elevation` interpolates: at the tile's origin, one tile down and one tile right."""
    tiles = join_subsolar_point(stack, metadata, "left")
    for name, (dy, dx) in {
        "sun_here": (0, 0),
        "sun_below": (1, 0),
        "sun_beside": (0, 1),
    }.items():
        corners = tiles.withColumns(
            {
                "y": (F.col("tile_y") + dy) * TILE_SIZE,
                "x": (F.col("tile_x") + dx) * TILE_SIZE,
            }
        )
        tiles = with_sun_angles(corners).select(
            *tiles.columns, F.cos(F.radians("sun_zenith")).alias(name)
        )
    return tiles


def sin_sun_elevation(pixel_index: Column) -> Column:
    """Interpolate the sine of the sun elevation at a pixel. Within a tile it is linear to better than 1e-8."""
    base = F.col("sun_here")
    delta = (F.col("sun_below") - base) * int_divide(pixel_index, TILE_SIZE) + (
        F.col("sun_beside") - base
    ) * (pixel_index % TILE_SIZE)
    return base + delta / TILE_SIZE


def with_sun_angles(pixels: DataFrame) -> DataFrame:
    """Add ``sun_zenith`` and ``sun_azimuth`` to pixels that have ``sun_lon`` and ``sun_lat`` columns."""
    zenith, azimuth = sun_direction(*map(F.col, ("lon", "lat", "sun_lon", "sun_lat")))
    geolocated = with_pixel_lon_lat(pixels, F.col("y") + 0.5, F.col("x") + 0.5)
    return with_columns_no_pushdown(geolocated, sun_zenith=zenith, sun_azimuth=azimuth)


def landsat_scene_sun_angles(metadata: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the scene-centre ``sun_zenith`` and ``sun_azimuth`` from each MTL."""
    angles = dict(
        sun_zenith=90 - mtl_number("SUN_ELEVATION"),
        sun_azimuth=mtl_number("SUN_AZIMUTH"),
    )
    return with_columns_no_pushdown(metadata, **angles).select(
        "product_id", *angles, *extra_columns
    )


def scene_centres(stack: DataFrame) -> DataFrame:
    """Return each product's grid and the centroid of its imaged pixels (``centre_y``, ``centre_x``, ``lon``, ``lat``)."""
    grouped = imaged_pixels(stack).groupBy("product_id", "sensor", *GEOREFERENCE)
    centres = grouped.agg(F.avg("y").alias("centre_y"), F.avg("x").alias("centre_x"))
    geolocated = with_pixel_lon_lat(
        centres, F.col("centre_y") + 0.5, F.col("centre_x") + 0.5
    )
    return with_columns_no_pushdown(geolocated, lon=F.col("lon"), lat=F.col("lat"))


def estimate_landsat_swath() -> Column:
    """Estimate the swath centre line for a :func:`scene_centres` row that also has ``sun_zenith``.

    The line passes through the centroid of the imaged pixels along the ground track heading at that latitude,
    corrected for the Earth's rotation. Daytime passes are descending and night-time passes are ascending.
    """
    cos_lat = F.cos(F.radians("lat"))
    eastward = F.greatest(math.cos(_INCLINATION) / cos_lat, F.lit(-1.0))
    northward = F.sqrt(1 - eastward * eastward) * F.when(
        F.col("sun_zenith") >= 90, 1
    ).otherwise(-1)
    heading = F.atan2(eastward - cos_lat / _ORBITS_PER_DAY, northward)
    grid_heading = heading - grid_convergence(F.col("lon"), F.col("lat"))
    return F.struct(
        "centre_y",
        "centre_x",
        heading.alias("heading"),
        grid_heading.alias("grid_heading"),
    )


def swath_centre_lines(swath_corners: DataFrame) -> DataFrame:
    """Return each product's centre ``line``, from the midpoint of its first scan (``x``, ``y``) to that of its last.

    ``east`` and ``north`` are the offsets between the two in metres. A product is dropped if a corner is null or not
    finite, or if the two midpoints coincide.
    """

    def midpoint(left: str, right: str, axis: str) -> Column:
        return F.col(f"{left}_{axis}") / 2 + F.col(f"{right}_{axis}") / 2

    x = midpoint("ul", "ur", "x")
    y = midpoint("ul", "ur", "y")
    east = midpoint("ll", "lr", "x") - x
    north = midpoint("ll", "lr", "y") - y
    line = F.struct(
        x.alias("x"), y.alias("y"), east.alias("east"), north.alias("north")
    )
    length = F.hypot(east, north)
    return (
        swath_corners.filter((length > 0) & (length < math.inf))
        .groupBy("product_id")
        .agg(F.min(line).alias("line"))
    )


def swath_from_centre_line(line: Column) -> Column:
    """Like :func:`estimate_landsat_swath`, but exact, using a :func:`swath_centre_lines` line; null if it is null."""
    grid_heading = F.atan2(line["east"], line["north"])
    swath = F.struct(
        ((F.col("origin_y") - line["y"]) / F.col("pixel_m") - 0.5).alias("centre_y"),
        ((line["x"] - F.col("origin_x")) / F.col("pixel_m") - 0.5).alias("centre_x"),
        (grid_heading + grid_convergence(F.col("lon"), F.col("lat"))).alias("heading"),
        grid_heading.alias("grid_heading"),
    )
    return F.when(line.isNotNull(), swath)


def view_angles_from_swath(y: Column, x: Column) -> tuple[Column, Column]:
    """Compute a pixel's view zenith and azimuth from its cross-track distance to the ``swath`` centre line."""
    swath = F.col("swath")
    east = x - swath["centre_x"]
    south = y - swath["centre_y"]
    right_of_track_m = (
        east * F.cos(swath["grid_heading"]) + south * F.sin(swath["grid_heading"])
    ) * F.col("pixel_m")
    central_angle = F.abs(right_of_track_m) / _EARTH_RADIUS_M
    orbit_radius_m = _EARTH_RADIUS_M + _ALTITUDE_M
    zenith = F.atan2(
        orbit_radius_m * F.sin(central_angle),
        orbit_radius_m * F.cos(central_angle) - _EARTH_RADIUS_M,
    )
    azimuth = F.degrees(swath["heading"]) + F.when(right_of_track_m > 0, -90).otherwise(
        90
    )
    return F.degrees(zenith), F.pmod(azimuth, F.lit(360.0))


def landsat_view_angles(
    stack: DataFrame, metadata: DataFrame, swath_corners: DataFrame | None = None
) -> DataFrame:
    """Compute ``view_zenith`` and ``view_azimuth`` for each imaged Landsat pixel. The stack is read twice.

    A cropped raster may lie anywhere across its swath, so ``swath_corners`` is needed to locate it. Without valid
    corners the raster is assumed to lie on the centre line, and ``from_corners`` is false.
    """
    if swath_corners is None:
        swath_corners = empty_table(stack.sparkSession, SCHEMAS["swath_corners"])
    line = F.col("line")
    swaths = (
        scene_centres(stack)
        .join(landsat_scene_sun_angles(metadata), "product_id", "left")
        .join(swath_centre_lines(swath_corners), "product_id", "left")
        .withColumns(
            {
                "swath": F.coalesce(
                    swath_from_centre_line(line), estimate_landsat_swath()
                ),
                "from_corners": line.isNotNull(),
            }
        )
    )
    pixels = imaged_pixels(
        lookup_join(
            stack, swaths.select("product_id", "swath", "from_corners"), ["product_id"]
        )
    )
    zenith, azimuth = view_angles_from_swath(F.col("y"), F.col("x"))
    view_columns = (zenith.alias("view_zenith"), azimuth.alias("view_azimuth"))
    return pixels.select("product_id", "y", "x", *view_columns, "from_corners")


def sentinel_pixel_angles(
    stack: DataFrame, products: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Look up the sun and view angles of the grid node covering each imaged pixel of ``products``, uninterpolated.

    Among the view grids with both angles at a node, the lowest band ID and then detector ID is used. The grids are
    merged per product and filtered to the few nodes overlapping each tile before the per-pixel lookup.
    """
    is_sun = F.col("band_id").eqNullSafe(SUN)
    valid_nodes = nodes.filter(
        is_sun | (F.col("zenith") + F.col("azimuth")).isNotNull()
    )
    top = F.col("node_y") * F.col("row_step").cast("long")
    left = F.col("node_x") * F.col("col_step").cast("long")
    bounds_m = dict(
        top=top,
        bottom=top + F.col("row_step"),
        left=left,
        right=left + F.col("col_step"),
    )
    merged = (
        valid_nodes.repartition("product_id")
        .withColumns({"is_sun": is_sun, **bounds_m})
        .groupBy("product_id", "is_sun", *bounds_m)
        .agg(
            F.min(F.struct("band_id", "detector_id", "zenith", "azimuth")).alias(
                "angles"
            )
        )
        .groupBy("product_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("angles", "is_sun", *bounds_m))).alias(
                "nodes"
            )
        )
    )

    def overlapping_nodes(first_y: Column, first_x: Column, size: int) -> Column:
        north, west = ((first + 0.5) * F.col("pixel_m") for first in (first_y, first_x))
        south, east = (start + (size - 1) * F.col("pixel_m") for start in (north, west))
        return F.filter(
            "nodes",
            lambda n: (n["top"] <= south)
            & (north < n["bottom"])
            & (n["left"] <= east)
            & (west < n["right"]),
        )

    tiles = lookup_join(
        stack, products.join(merged, "product_id", "left"), ["product_id"]
    )
    tiles = with_columns_no_pushdown(
        tiles,
        nodes=overlapping_nodes(
            F.col("tile_y") * TILE_SIZE, F.col("tile_x") * TILE_SIZE, TILE_SIZE
        ),
    )
    pixels = imaged_pixels(
        tiles.select(*TILE_KEY, "pixel_m", "fill_count", "red", "nodes")
    )
    pixels = with_columns_no_pushdown(
        pixels, nodes=overlapping_nodes(F.col("y"), F.col("x"), 1)
    )
    sun = F.get(F.filter("nodes", lambda node: node["is_sun"]), 0)["angles"]
    view = F.get(F.filter("nodes", lambda node: ~node["is_sun"]), 0)["angles"]
    angles = {"sun": sun, "view": view}
    columns = (
        angles[prefix][name].alias(f"{prefix}_{name}")
        for prefix in angles
        for name in ("zenith", "azimuth")
    )
    return pixels.select("product_id", "y", "x", *columns)


def sentinel_scene_angles(nodes: DataFrame) -> DataFrame:
    """Compute each Sentinel-2 scene's mean sun and view angles, using the circular mean for azimuths."""

    def mean_angles(prefix: str, condition: Column) -> list[Column]:
        azimuth = F.radians(F.when(condition, F.col("azimuth")))
        mean_azimuth = F.degrees(F.atan2(F.avg(F.sin(azimuth)), F.avg(F.cos(azimuth))))
        return [
            F.avg(F.when(condition, F.col("zenith"))).alias(f"{prefix}_zenith"),
            mean_azimuth.alias(f"{prefix}_azimuth"),
        ]

    is_sun = F.col("band_id").eqNullSafe(SUN)
    return nodes.groupBy("product_id").agg(
        *mean_angles("sun", is_sun), *mean_angles("view", ~is_sun)
    )
