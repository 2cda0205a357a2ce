"""Stack each scene's single-band tiles on its working grid.

A *stack* has one row per product and tile position, and one array column per *layer*. Each array holds the tile in
row-major order, 16 pixels per row; it is null for a missing tile and may be shorter than a full tile. Data is
shuffled and stored as tiles, and only exploded into pixel rows within a stage.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.pixels import indexes, pixel_x, pixel_y
from verdance.functions.radiometry import mask_fill_value
from verdance.functions.text import map_lookup
from verdance.grids import MASK_BAND, TILE_CELLS
from verdance.operators.imagery.resampling import assemble_layer, resample_to_pieces
from verdance.scaling.staging import with_columns_no_pushdown
from verdance.sensors import L8, LANDSAT, SENSORS, SENTINEL, Sensor, by_sensor

Layers = Mapping[str, Mapping[str, str]]
"""Maps each layer of a stack to its source band for each sensor."""

TILE_KEY = ("product_id", "tile_y", "tile_x")
GEOREFERENCE = ("epsg", "origin_x", "origin_y", "pixel_m")

LANDSAT_REFLECTIVE: Layers = {
    band.lower(): {
        sensor.name: band for sensor in LANDSAT if band in sensor.stack_bands
    }
    for band in L8.stack_bands
    if band not in L8.thermal_bands
}
LANDSAT_THERMAL: Layers = {
    name: {sensor.name: sensor.thermal_bands[index] for sensor in LANDSAT}
    for index, name in enumerate(("thermal_1", "thermal_2"))
}
SENTINEL_BANDS: Layers = {
    band.lower(): {SENTINEL.name: band} for band in SENTINEL.stack_bands
}


def layers_for_roles(*roles: str, sensors: Sequence[Sensor] = SENSORS) -> Layers:
    """Build a layer mapping from sensor-independent band roles such as ``red``, ``thermal`` or ``mask``."""
    bands_by_sensor = {
        sensor.name: {**sensor.roles, "mask": MASK_BAND} for sensor in sensors
    }
    return {
        role: {
            name: bands[role]
            for name, bands in bands_by_sensor.items()
            if role in bands
        }
        for role in roles
    }


def is_valid_tile() -> Column:
    """Check that a band tile's ``cells`` array has ``h * w`` elements."""
    return F.array_size("cells").eqNullSafe(F.col("h") * F.col("w"))


def select_layer_tiles(band_tiles: DataFrame, layers: Layers) -> DataFrame:
    """Filter to the valid tiles of the layers' source bands and add each tile's ``layer`` index."""
    layer_indices = {
        sensor.name: {
            alias: index
            for index, bands in enumerate(layers.values())
            if sensor.name in bands
            for alias in sensor.spellings(bands[sensor.name])
        }
        for sensor in SENSORS
    }
    sensors = [name for name, bands in layer_indices.items() if bands]
    band_aliases = sorted(
        {alias for bands in layer_indices.values() for alias in bands}
    )
    filtered = band_tiles.filter(
        F.col("sensor").isin(sensors) & F.col("band").isin(band_aliases)
    )
    layer = by_sensor(
        lambda s: (
            map_lookup(F.col("band"), layer_indices[s.name])
            if layer_indices[s.name]
            else None
        )
    )
    return filtered.withColumn("layer", layer).filter(
        F.col("layer").isNotNull() & is_valid_tile()
    )


def stack_tiles(band_tiles: DataFrame, layers: Layers) -> DataFrame:
    """Stack the layers in one shuffle, deduplicating tiles and treating malformed ones as missing.

    Bands are resampled by nearest neighbour beforehand, so only the pixels that are used get shuffled.
    """
    pieces = resample_to_pieces(select_layer_tiles(band_tiles, layers))
    grouped = pieces.groupBy(*TILE_KEY, "sensor", *GEOREFERENCE).agg(
        F.collect_set(F.struct("slot", "cells")).alias("pieces")
    )
    stacked = with_columns_no_pushdown(
        grouped,
        stack=F.transform(
            indexes(len(layers)), lambda layer: assemble_layer(F.col("pieces"), layer)
        ),
        fill_count=by_sensor(lambda sensor: sensor.fill_count),
    )
    layer_columns = (
        F.col("stack")[index].alias(name) for index, name in enumerate(layers)
    )
    return stacked.select(
        *TILE_KEY, "sensor", *GEOREFERENCE, "fill_count", *layer_columns
    )


def explode_pixel_positions(stack: DataFrame) -> DataFrame:
    """Explode each tile into one row per pixel, with ``y``, ``x`` and the pixel's array index ``spot``."""
    pixel_index = F.col("spot")
    positions = stack.withColumn("spot", F.explode(indexes(TILE_CELLS)))
    return positions.withColumns({"y": pixel_y(pixel_index), "x": pixel_x(pixel_index)})


def with_pixel_values(positions: DataFrame, layers: Collection[str]) -> DataFrame:
    """Replace each layer's array with its digital number (DN) at index ``spot``, masking fill values to null."""
    # Extracting the elements in a separate step keeps the generated loop small, so the JVM compiles it much sooner.
    elements = with_columns_no_pushdown(
        positions, **{name: F.get(name, F.col("spot")) for name in layers}
    )
    return elements.withColumns(
        {name: mask_fill_value(F.col(name), F.col("fill_count")) for name in layers}
    )


def explode_stack_pixels(stack: DataFrame, layers: Collection[str]) -> DataFrame:
    """Explode each tile into one row per pixel, with each layer's DN."""
    return with_pixel_values(explode_pixel_positions(stack), layers)


def stack_band_pixels(band_tiles: DataFrame, layers: Layers) -> DataFrame:
    """Return the DNs of all layers per pixel, dropping pixels where every layer is null."""
    pixels = explode_stack_pixels(stack_tiles(band_tiles, layers), layers)
    return pixels.select("product_id", "y", "x", *layers).filter(
        F.coalesce(*layers).isNotNull()
    )
