"""Compute the Enhanced Vegetation Index (EVI) from calibrated stacks and apply a supplied class mask."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import radiometry
from verdance.functions.pixels import indexes
from verdance.grids import CLOUD, SHADOW, TILE_CELLS
from verdance.operators.imagery.bands import (
    GEOREFERENCE,
    TILE_KEY,
    explode_pixel_positions,
    with_pixel_values,
)
from verdance.operators.imagery.calibration import (
    gain_columns,
    scaled_reflectance_layer,
)
from verdance.operators.imagery.warp import TARGET_PIXEL_COLUMNS, target_pixels
from verdance.scaling.staging import with_columns_no_pushdown

EVI_BANDS = ("blue", "red", "nir")
EVI_ROLES = (*EVI_BANDS, "mask")


def masked_evi(stack: DataFrame) -> DataFrame:
    """Return ``evi`` for each pixel with all three reflectances, and a ``status`` that explains any null value."""
    mask, index = F.col("mask"), F.col("index")
    status = (
        F.when(mask.isNull(), "no_mask")
        .when(mask == CLOUD, "cloud")
        .when(mask == SHADOW, "shadow")
        .when(index.isNull(), "undefined")
        .when(~radiometry.is_valid_evi(index), "out_of_range")
        .otherwise("ok")
    )
    evi = F.when(is_usable(index, mask), index)
    return _with_evi(explode_pixel_positions(stack)).select(
        "product_id", "y", "x", status.alias("status"), evi.alias("evi")
    )


def reprojected_evi(stack: DataFrame) -> DataFrame:
    """Reproject usable EVI values onto the shared grid, keeping each value's source pixel on the working grid."""
    targets = _with_evi(target_pixels(stack.dropna(subset=list(EVI_ROLES))))
    return targets.filter(is_usable(F.col("index"), F.col("mask"))).select(
        *TARGET_PIXEL_COLUMNS, F.col("index").alias("evi")
    )


def is_usable(index: Column, pixel_class: Column) -> Column:
    """Return whether a pixel is unobscured and its EVI is within the valid range."""
    return ~radiometry.is_obscured(pixel_class) & radiometry.is_valid_evi(index)


def evi_tiles(
    stack: DataFrame, predicate: Callable[[Column, Column], Column] = is_usable
) -> DataFrame:
    """Return each tile's 256 EVI values as ``cells``, set to null unless ``predicate(index, pixel_class)`` is true."""
    reflectance_tiles = with_columns_no_pushdown(
        stack, **{name: scaled_reflectance_layer(name) for name in EVI_BANDS}
    )
    evi_values = F.transform(
        indexes(TILE_CELLS),
        lambda position: radiometry.evi(*(F.get(name, position) for name in EVI_BANDS)),
    )
    cells = F.transform(
        evi_values,
        lambda index, position: F.when(
            predicate(index, F.get("mask", position)), index
        ),
    )
    return with_columns_no_pushdown(reflectance_tiles, cells=cells).select(
        *TILE_KEY, *GEOREFERENCE, "cells"
    )


def _with_evi(pixel_positions: DataFrame) -> DataFrame:
    """Add the EVI (``index``) and class (``mask``) of the pixel at ``spot``, dropping rows that lack a reflectance."""
    scaled_bands = {
        name: radiometry.stored(radiometry.reflectance(F.col(name), gain_columns(name)))
        for name in EVI_BANDS
    }
    pixels = with_columns_no_pushdown(
        with_pixel_values(pixel_positions, EVI_BANDS),
        mask=F.get("mask", F.col("spot")),
        **scaled_bands,
    )
    return pixels.dropna(subset=list(EVI_BANDS)).withColumn(
        "index", radiometry.evi(*map(F.col, EVI_BANDS))
    )
