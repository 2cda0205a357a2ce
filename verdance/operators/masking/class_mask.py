"""End-to-end Fmask algorithm: classify every pixel from calibrated bands."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.functions import radiometry
from verdance.functions.pixels import indexes, int_divide
from verdance.grids import (
    CLASS_NAMES,
    CLEAR,
    CLOUD,
    FILL,
    MASK_BAND,
    SHADOW,
    SNOW,
    TILE_SIZE,
    WATER,
)
from verdance.kernels.canvas import Canvas
from verdance.operators.imagery.angles import view_angles_from_swath
from verdance.operators.imagery.bands import GEOREFERENCE, TILE_KEY
from verdance.operators.imagery.blocks import (
    TILE_DDL,
    map_blocks_with_rows,
    pack_tiles,
    decode_pixel_id,
    materialize_blocks,
)
from verdance.operators.imagery.inventory import working_grids
from verdance.operators.imagery.scene_geometry import scene_geometry
from verdance.operators.imagery.vegetation import EVI_BANDS
from verdance.operators.masking import shadows
from verdance.operators.masking.cloud_detection import (
    CloudDetection,
    CloudSettings,
    is_open_water,
    spectral_stack,
    scaled_infrared_mean,
)
from verdance.operators.masking.cloud_shapes import (
    CLOUD_BUFFER_M,
    FINEST_PIXEL_M,
    cloud_cores,
    given_classes,
    distance_to_mask_m,
)
from verdance.operators.masking.shadows import ShadowSettings, rasterize_shadows
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize,
    run_concurrently,
)
from verdance.sensors import SENSORS, Sensor

SHADOW_BUFFER_M = 300

# Pixels that pass the water test but are not open water. They are classified as water unless matched to a shadow.
_WATERLIKE = WATER + 1

_GEOREFERENCE_DDL = "epsg int, origin_x double, origin_y double, pixel_m int"


@dataclass(frozen=True)
class MaskSettings:
    """Buffer distances in metres and detection thresholds for clouds and shadows."""

    cloud_buffer_m: float = 0
    shadow_buffer_m: float = 0
    clouds: CloudSettings = CloudSettings()
    shadows: ShadowSettings = ShadowSettings()

    def __post_init__(self) -> None:
        if min(self.cloud_buffer_m, self.shadow_buffer_m) < 0:
            raise ValueError("a margin cannot be negative")


BUFFERED_MASK_SETTINGS = MaskSettings(CLOUD_BUFFER_M, SHADOW_BUFFER_M)


class Classification(NamedTuple):
    """Tiles with each complete pixel's class as ``mask``, and the geometry of each scene."""

    classes: DataFrame
    scenes: LookupTable


def classify(
    stack: DataFrame,
    scene_files: DataFrame,
    sensors: Sequence[Sensor],
    settings: MaskSettings = MaskSettings(),
    with_index: bool = False,
) -> Classification:
    """Classify every complete pixel of a materialized spectral stack.

    Clouds are detected, smoothed, labelled, and projected away from the sun until they match a shadow candidate.
    Clouds and shadows are then buffered, with cloud taking precedence where they overlap. If ``with_index`` is true,
    the tiles also include their georeference and the ``evi`` of pixels that are neither cloud nor shadow.

    The per-pixel results are shuffled into blocks once, and all later steps reuse that partitioning. Only clouds,
    shadow candidates and block boundaries are exchanged between blocks, as runs of pixels.
    """
    surface_tiles, scenes = run_concurrently(
        stack.sparkSession,
        lambda: _detect_surface_classes(stack, settings.clouds, with_index),
        lambda: LookupTable(
            scene_geometry(stack, scene_files, sensors), ["product_id"]
        ),
    )
    buffer_pixels = int(
        max(settings.cloud_buffer_m, settings.shadow_buffer_m) // FINEST_PIXEL_M
    )
    halo_pixels = max(buffer_pixels + settings.shadows.slack_pixels + 1, TILE_SIZE)
    evi_columns = ["evi"] if with_index else []
    blocks = materialize_blocks(
        scenes.part(F.lit(True), *GEOREFERENCE).join(surface_tiles),
        halo_pixels,
        *evi_columns,
    )
    detection_blocks = blocks.drop(*evi_columns, *GEOREFERENCE)
    shapes = shadows.find_clouds_and_shadow_candidates(
        detection_blocks, "infrared", _smoothed_classes, settings.shadows, on_land=True
    )
    with_offsets = _with_shadow_offset(scenes.join(shapes).filter(_is_sunlit()))
    shapes = materialize(
        with_offsets.select(*shapes.columns, "drift_y", "drift_x"), as_dealt=True
    )

    def classify_block(canvas: Canvas, block_shadows: pa.Table) -> pa.Table:
        mask = _smoothed_classes(canvas)
        rasterize_shadows(canvas, mask, block_shadows, settings.shadows)
        mask = _buffer_mask(
            np.where(mask == _WATERLIKE, WATER, mask),
            canvas.scalar("pixel_m"),
            settings,
        )
        if not with_index:
            return canvas.own_tiles(mask=mask)
        tiles = canvas.own_tiles(
            mask=mask,
            evi=np.where(np.isin(mask, (CLOUD, SHADOW)), np.nan, canvas.layer("evi")),
        )
        for name in GEOREFERENCE:
            tiles = tiles.append_column(
                name, pa.repeat(canvas.scalar(name), len(tiles))
            )
        return tiles

    projected_shadows = shadows.project_shadows(
        shapes,
        shadows.match_shadows(shapes, settings.shadows),
        buffer_pixels,
        settings.shadows,
    )
    schema = f"{TILE_DDL}, mask array<int>" + (
        f", evi array<float>, {_GEOREFERENCE_DDL}" if with_index else ""
    )
    return Classification(
        map_blocks_with_rows(
            blocks.drop("infrared", "rim"),
            projected_shadows,
            classify_block,
            schema,
            halo_pixels,
        ),
        scenes,
    )


def build_class_masks(
    band_tiles: DataFrame, scene_files: DataFrame, sensors: Sequence[Sensor] = SENSORS
) -> DataFrame:
    """Build each scene's buffered six-class mask, as rows of the ``band_tiles`` table for the band ``MASK``.

    A mask has a tile wherever any of its input bands has one. Incomplete pixels are set to the fill value.
    """
    stack = materialize(spectral_stack(band_tiles, scene_files, sensors))
    grids = LookupTable(working_grids(band_tiles), ["product_id"])
    classes = classify(stack, scene_files, sensors, BUFFERED_MASK_SETTINGS).classes
    with_tile_size = grids.join(
        stack.select(*TILE_KEY).join(classes, list(TILE_KEY), "left")
    ).withColumns(
        {
            "h": F.least(
                F.col("height") - F.col("tile_y") * TILE_SIZE, F.lit(TILE_SIZE)
            ),
            "w": F.least(
                F.col("width") - F.col("tile_x") * TILE_SIZE, F.lit(TILE_SIZE)
            ),
        }
    )

    def build_row(y: Column) -> Column:
        return F.transform(
            indexes(F.col("w")),
            lambda x: F.coalesce(F.get("mask", y * TILE_SIZE + x), F.lit(FILL)),
        )

    band = F.lit(MASK_BAND).alias("band")
    cells = F.flatten(F.transform(indexes(F.col("h")), build_row)).alias("cells")
    return with_tile_size.select(
        "product_id", "sensor", band, "tile_y", "tile_x", "h", "w", cells, *GEOREFERENCE
    )


def explode_mask_pixels(masks: DataFrame) -> DataFrame:
    """Explode mask tiles into one row per pixel, with ``y``, ``x``, ``pixel_class`` and ``class_name``."""
    position, w = F.col("position"), F.col("w")
    return masks.select(
        "*", F.posexplode("cells").alias("position", "pixel_class")
    ).select(
        "product_id",
        (F.col("tile_y") * TILE_SIZE + int_divide(position, w)).alias("y"),
        (F.col("tile_x") * TILE_SIZE + position % w).alias("x"),
        "pixel_class",
        _class_name(F.col("pixel_class")).alias("class_name"),
    )


def mask_agreement(
    band_tiles: DataFrame,
    scene_files: DataFrame,
    settings: MaskSettings = MaskSettings(),
) -> DataFrame:
    """Count complete pixels by sensor, ``supplied_class`` and ``detected_class``, with no buffering by default.

    ``share`` is each count as a fraction of its sensor's total for the supplied class. A drop in agreement indicates
    that the thresholds or the masks have drifted.
    """
    stack = materialize(spectral_stack(band_tiles, scene_files, SENSORS, "mask"))
    detected = classify(
        stack, scene_files, SENSORS, settings
    ).classes.withColumnRenamed("mask", "detected")
    joined = detected.join(
        stack.select(*TILE_KEY, "sensor", F.col("mask").alias("supplied")),
        list(TILE_KEY),
    )
    pixels = joined.select("sensor", F.inline(F.arrays_zip("supplied", "detected")))
    class_names = (
        _class_name(F.col(source)).alias(f"{source}_class")
        for source in ("supplied", "detected")
    )
    counts = (
        pixels.filter(
            F.col("supplied").between(CLEAR, WATER) & F.col("detected").isNotNull()
        )
        .groupBy("sensor", *class_names)
        .agg(F.count("*").alias("n_pixels"))
    )
    class_total = F.sum("n_pixels").over(Window.partitionBy("sensor", "supplied_class"))
    return counts.withColumn("share", F.col("n_pixels") / class_total)


def estimate_cloud_heights(
    tiles: DataFrame, sun_angles: DataFrame, settings: ShadowSettings = ShadowSettings()
) -> DataFrame:
    """Match the clouds in a supplied ``mask`` to shadow candidates in the scaled ``nir`` layer, assuming a nadir view.

    Returns one row per cloud for scenes with the sun above the horizon: its first pixel, its ``score``, and, for a
    good match, its ``height_m`` and the offset ``dy`` and ``dx`` to its shadow.
    """
    offset_y, offset_x = shadows.shadow_offset_per_metre(
        F.col("sun_zenith"), F.col("sun_azimuth")
    )
    sunlit_scenes = sun_angles.filter(_is_sunlit()).join(
        tiles.select("product_id", "pixel_m").distinct(), "product_id"
    )
    offsets = LookupTable(
        sunlit_scenes.select(
            "product_id", offset_y.alias("drift_y"), offset_x.alias("drift_x")
        ),
        ["product_id"],
    )
    shapes = shadows.find_clouds_and_shadow_candidates(
        tiles.select(*TILE_KEY, "nir", "mask"), "nir", given_classes, settings
    )
    matches = shadows.match_shadows(materialize(offsets.join(shapes)), settings)
    first_y, first_x = decode_pixel_id(F.col("cloud"))
    with_shifts = offsets.join(matches).withColumns(
        {"first_y": first_y, "first_x": first_x, **shadows.shadow_shift()}
    )
    return with_shifts.select(
        "product_id", "first_y", "first_x", "score", "height_m", "dy", "dx"
    )


def _detect_surface_classes(
    stack: DataFrame, settings: CloudSettings, with_index: bool
) -> DataFrame:
    """Return tiles with ``surface``, ``infrared`` and optionally ``evi`` layers, plus the scene's ``rim`` value."""
    water_class = F.when(is_open_water(settings), WATER).otherwise(_WATERLIKE)
    surface = (
        F.when(F.col("is_snow"), SNOW)
        .when(F.col("is_water"), water_class)
        .otherwise(CLEAR)
    )
    layers = {
        "surface": (surface * F.when(F.col("is_cloud"), -1).otherwise(1)).cast(
            "tinyint"
        ),
        "infrared": scaled_infrared_mean(),
    }
    if with_index:
        layers["evi"] = radiometry.evi(
            *(radiometry.stored(F.col(name)) for name in EVI_BANDS)
        )
    pixels = CloudDetection(stack, settings, with_rim=True).pixels()
    return pack_tiles(pixels.withColumns(layers), list(layers), carried=["rim"])


def _class_name(pixel_class: Column) -> Column:
    return F.get(F.lit(list(CLASS_NAMES)), pixel_class)


def _is_sunlit() -> Column:
    return (F.col("sun_zenith") < 90) & F.col("sun_azimuth").isNotNull()


def _smoothed_classes(canvas: Canvas) -> np.ndarray:
    """Return pixel classes after cloud smoothing and before shadow detection.

    The ``surface`` layer holds the surface class, negated where cloud was detected.
    """
    surface = canvas.layer("surface")
    return np.where(
        cloud_cores(surface < 0) & ~np.isnan(surface), CLOUD, np.abs(surface)
    )


def _buffer_mask(mask: np.ndarray, pixel_m: int, settings: MaskSettings) -> np.ndarray:
    buffered = mask.copy()
    for pixel_class, buffer_m in (
        (SHADOW, settings.shadow_buffer_m),
        (CLOUD, settings.cloud_buffer_m),
    ):
        buffered[
            ~np.isnan(mask)
            & (distance_to_mask_m(mask == pixel_class, pixel_m, buffer_m) <= buffer_m)
        ] = pixel_class
    return buffered


def _with_shadow_offset(shapes: DataFrame) -> DataFrame:
    """Add the cloud-to-shadow offset per metre of cloud height as ``drift_y`` and ``drift_x``.

    Parallax displaces a cloud away from the satellite, while its shadow falls away from the sun. The offset is the
    difference between the two displacements.
    """
    zenith, azimuth = view_angles_from_swath(
        *decode_pixel_id(F.greatest("cloud", F.lit(0)))
    )
    with_view_angles = with_columns_no_pushdown(
        shapes,
        view_zenith=F.coalesce("view_zenith", zenith),
        view_azimuth=F.coalesce("view_azimuth", azimuth),
    )
    sun_offset = shadows.shadow_offset_per_metre(
        F.col("sun_zenith"), F.col("sun_azimuth")
    )
    view_offset = shadows.shadow_offset_per_metre(
        F.col("view_zenith"), F.col("view_azimuth")
    )
    offset_y, offset_x = (
        shadow - F.coalesce(parallax, F.lit(0.0))
        for shadow, parallax in zip(sun_offset, view_offset)
    )
    return with_columns_no_pushdown(
        with_view_angles, drift_y=offset_y, drift_x=offset_x
    )
