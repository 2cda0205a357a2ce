"""Detect cloud shadows by matching local depressions in the infrared band to the clouds that could have cast them.

This is the second stage of the Fmask algorithm (Zhu and Woodcock 2012).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import radiometry
from verdance.grids import CLOUD, SHADOW, WATER
from verdance.kernels.canvas import (
    Canvas,
    neighbourhood_sum,
    squared_distance_transform,
)
from verdance.kernels.drainage import MIN_LEVEL
from verdance.operators.imagery import blocks
from verdance.operators.imagery.bands import TILE_KEY
from verdance.operators.imagery.blocks import BLOCK_KEY, CostSurface
from verdance.operators.masking.cloud_shapes import (
    FRAGMENT_DDL,
    ClassReader,
    cloud_terrain,
    label_runs,
)
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import with_columns_no_pushdown

HOLLOW, BORDER = -1, -2

_LOOKUP_BATCH_SIZE = 1_000_000
_COUNT_BITS = 32

# Nodata gaps up to twice this wide, such as Landsat-7 scan line gaps, do not count as a scene border.
_GAP_RADIUS = 7

# In pixels. At low sun elevations, dark pixels further from the border are no evidence of clouds outside the scene.
_MAX_SWEEP_LENGTH = 1024


@dataclass(frozen=True)
class ShadowSettings:
    """Shadow detection settings: minimum depression depth (in stored reflectance), cloud heights and match threshold.

    ``slack_pixels`` is the tolerance for differences between a shadow's outline and its cloud's. With
    ``outside_clouds``, dark pixels near the sunward border also count as shadow, since the cloud casting them would
    lie outside the scene.
    """

    min_depth: int = 200
    heights_m: range = range(200, 12_001, 100)
    min_fit: float = 0.3
    slack_pixels: int = 3
    outside_clouds: bool = True


def shadow_candidates(
    tiles: DataFrame, settings: ShadowSettings = ShadowSettings()
) -> DataFrame:
    """Return the shadow candidate (dark) pixels with their ``nir`` and ``filled_nir`` values.

    Depression filling is applied to the stored reflectance, with nodata pixels as outlets. A pixel is a candidate if
    its filled value exceeds its original value by more than ``min_depth``.
    """

    def process_block(canvas: Canvas, levels: np.ndarray) -> pa.Table:
        y, x, nir, levels = (
            raster[canvas.own()]
            for raster in (*canvas.coordinates(), canvas.layer("nir"), levels)
        )
        is_dark = levels > nir + settings.min_depth
        return canvas.rows(
            y=y[is_dark], x=x[is_dark], nir=nir[is_dark], filled_nir=levels[is_dark]
        )

    schema = "product_id string, y int, x int, nir int, filled_nir int"
    return blocks.map_least_cost_paths(
        tiles.select(*TILE_KEY, "nir"),
        [partial(_build_cost_surface, "nir")],
        process_block,
        schema,
    )


def find_clouds_and_shadow_candidates(
    tiles: DataFrame,
    layer: str,
    class_reader: ClassReader,
    settings: ShadowSettings = ShadowSettings(),
    on_land: bool = False,
) -> DataFrame:
    """Return all cloud fragments, plus one fragment per block labelled ``HOLLOW`` with the dark pixels of ``layer``.

    If the tiles have a ``rim`` column, it is a lower bound on the fill level, so that shadows at the edge of a scene
    are still detected. With ``outside_clouds``, the pixels along that edge form another fragment labelled ``BORDER``.

    Water is dark even when unshadowed. ``on_land`` excludes the water class from the candidates, so that it neither
    biases the cloud height estimate nor is misclassified as shadow.
    """
    has_rim = "rim" in tiles.columns

    def process_block(
        canvas: Canvas, labels: np.ndarray, levels: np.ndarray
    ) -> pa.Table:
        if has_rim and canvas.scalar("rim") is not None:
            levels = np.maximum(levels, int(canvas.scalar("rim")))
        is_dark = levels > canvas.layer(layer) + settings.min_depth
        candidates = np.where(
            is_dark & (class_reader(canvas) != WATER) if on_land else is_dark,
            HOLLOW,
            MIN_LEVEL,
        )
        borders = (
            [np.where(_is_nodata_border(canvas.layer(layer)), BORDER, MIN_LEVEL)]
            if settings.outside_clouds
            else []
        )
        return pa.concat_tables(
            [label_runs(canvas, raster) for raster in (labels, candidates, *borders)]
        )

    surface_builders = [
        partial(cloud_terrain, class_reader),
        partial(_build_cost_surface, layer),
    ]
    return blocks.map_least_cost_paths(
        tiles, surface_builders, process_block, FRAGMENT_DDL
    )


def shadow_offset_per_metre(zenith: Column, azimuth: Column) -> tuple[Column, Column]:
    """Return a point's ground offset in pixels (down, right) per metre of height, for a ray from the given angles."""
    distance = F.tan(F.radians(zenith)) / F.col("pixel_m")
    return distance * F.cos(F.radians(azimuth)), -distance * F.sin(F.radians(azimuth))


def match_shadows(
    shapes: DataFrame, settings: ShadowSettings = ShadowSettings()
) -> DataFrame:
    """Return each cloud's ``n_pixels``, best ``score`` and, above ``min_fit``, the lowest ``height_m`` with that score.

    ``shapes`` is the output of :func:`find_clouds_and_shadow_candidates` with ``drift_y`` and ``drift_x`` added. The
    score is the fraction of the shifted cloud that overlaps dark pixels, excluding the part that overlaps cloud.
    Fragments are replicated to the blocks along their shadow's path, where each run costs two lookups per height.
    """
    heights = np.array(settings.heights_m)
    block_size = blocks.block_size_pixels(shapes)

    def count_overlaps(block_shapes: pa.Table, block_fragments: pa.Table) -> pa.Table:
        window = _RasterWindow(
            block_shapes["block_y"][0].as_py() * block_size,
            block_shapes["block_x"][0].as_py() * block_size,
            (block_size, block_size),
        )
        counts = _count_shadow_overlaps(window, block_shapes, block_fragments, heights)
        height_idx, fragment_idx = np.nonzero(counts)
        on_cloud, on_dark = np.divmod(counts[height_idx, fragment_idx], 2**_COUNT_BITS)
        key_columns = {
            name: block_fragments[name].take(fragment_idx) for name in cloud_key
        }
        return pa.table(
            dict(
                key_columns,
                height_m=heights[height_idx],
                on_cloud=on_cloud,
                on_dark=on_dark,
            )
        )

    cloud_key = ["product_id", "cloud"]
    shapes = shapes.filter(F.col("cloud") != BORDER)
    fragments = shapes.filter(F.col("cloud") != HOLLOW)
    schema = (
        "product_id string, cloud bigint, height_m int, on_cloud bigint, on_dark bigint"
    )
    replicated = _assign_to_shadow_path_blocks(
        fragments.select(*cloud_key, "runs", "drift_y", "drift_x"), settings.heights_m
    )
    overlaps = (
        blocks.cogroup_blocks(
            shapes.select(*BLOCK_KEY, "cloud", "runs"),
            replicated,
            count_overlaps,
            schema,
        )
        .groupBy(*cloud_key, "height_m")
        .agg(F.sum("on_cloud").alias("on_cloud"), F.sum("on_dark").alias("on_dark"))
        .filter(F.col("on_dark") > 0)
    )
    sizes = (
        fragments.select(*cloud_key, F.inline("runs"))
        .groupBy(*cloud_key)
        .agg(F.sum("length").alias("n_pixels"))
    )
    score = F.coalesce(
        F.col("on_dark") / (F.col("n_pixels") - F.col("on_cloud")), F.lit(0.0)
    )
    best_height = F.min_by("height_m", F.struct(-score, "height_m"))
    return (
        sizes.join(overlaps, cloud_key, "left")
        .groupBy(*cloud_key, "n_pixels")
        .agg(
            F.max(score).alias("score"),
            F.when(F.max(score) > settings.min_fit, best_height).alias("height_m"),
        )
    )


def shadow_shift() -> dict[str, Column]:
    """Return ``dy`` and ``dx``, the shadow offset in whole pixels for a row's drift and ``height_m``."""
    return {
        f"d{axis}": radiometry.round_half_away_from_zero(
            F.col("height_m") * F.col(f"drift_{axis}")
        )
        for axis in "yx"
    }


def project_shadows(
    shapes: DataFrame, matches: DataFrame, margin: int, settings: ShadowSettings
) -> DataFrame:
    """Assign the shadow candidates and each matched cloud's shifted outline to the blocks where
    :func:`rasterize_shadows` needs them to be correct within a halo of ``margin`` pixels.

    Clouds outside a scene are assumed to be at the pixel-weighted median height of its matched clouds, or at the
    minimum height if there are none. The border is shifted for that height and assigned to every block along its path.
    """
    cloud = F.col("cloud")
    dy = F.col("dy")
    dx = F.col("dx")
    height_samples = matches.dropna(subset=["height_m"]).withColumn(
        "cloud", F.explode(F.array(cloud, F.lit(BORDER)))
    )
    median = F.percentile("height_m", 0.5, F.col("n_pixels")).alias("height_m")
    median_heights = height_samples.groupBy("product_id", "cloud").agg(median)
    default_height = F.when(cloud == HOLLOW, 0).when(
        cloud == BORDER, settings.heights_m[0]
    )
    with_heights = lookup_join(shapes, median_heights, ["product_id", "cloud"], "left")
    max_height = F.when(
        cloud == BORDER,
        F.try_divide(F.lit(_MAX_SWEEP_LENGTH), F.hypot("drift_y", "drift_x")),
    )
    clamped = with_heights.withColumn(
        "height_m", F.least(F.coalesce("height_m", default_height), max_height)
    )
    outlines = clamped.dropna(subset=["height_m"]).withColumns(shadow_shift())
    padding = margin + F.when(cloud == HOLLOW, 0).otherwise(settings.slack_pixels)
    (top, left, bottom, right), sweep_start = _run_bounds(), F.when(cloud == BORDER, 0)
    top_left = (
        top + F.least(dy, sweep_start) - padding,
        left + F.least(dx, sweep_start) - padding,
    )
    bottom_right = (
        bottom + F.greatest(dy, sweep_start) + padding,
        right + F.greatest(dx, sweep_start) + padding,
    )
    return blocks.addressed(
        outlines.select("product_id", "cloud", "runs", dy, dx), *top_left, *bottom_right
    )


def rasterize_shadows(
    canvas: Canvas, mask: np.ndarray, projected: pa.Table, settings: ShadowSettings
) -> None:
    """Mark dark pixels of ``mask`` as shadow, in place, where they lie within ``slack_pixels`` of an outline from
    :func:`project_shadows` or of the area swept by the border."""
    window = _RasterWindow(canvas.top, canvas.left, canvas.shape)
    slack = settings.slack_pixels
    is_border = pc.equal(projected["cloud"], BORDER)
    candidates_and_clouds = _split_candidates_and_clouds(
        projected.filter(pc.invert(is_border))
    )
    is_dark, is_projected = (
        _PixelRuns(window, rows).covered(rows["dy"], rows["dx"])
        for rows in candidates_and_clouds
    )
    is_covered = (
        is_projected | _sweep_mask(window, projected.filter(is_border))
    ) & ~np.isnan(mask)
    mask[
        (squared_distance_transform(is_covered, slack) <= slack**2)
        & is_dark
        & (mask != CLOUD)
    ] = SHADOW


def _is_nodata_border(values: np.ndarray) -> np.ndarray:
    """Return a mask of the valid pixels adjacent to a wide nodata region."""
    radius = _GAP_RADIUS + 1
    is_far_from_data = (
        squared_distance_transform(np.pad(~np.isnan(values), radius), _GAP_RADIUS)
        > _GAP_RADIUS**2
    )
    return (
        ~np.isnan(values)
        & (squared_distance_transform(is_far_from_data, radius) <= radius**2)[
            radius:-radius, radius:-radius
        ]
    )


def _sweep_mask(window: _RasterWindow, fragments: pa.Table) -> np.ndarray:
    """Return a mask of the window's pixels swept by translating the fragments along their ``dy`` and ``dx``."""
    dy = fragments["dy"].to_numpy()
    dx = fragments["dx"].to_numpy()
    fractions = np.linspace(0, 1, 1 + np.abs([dy, dx]).max(initial=0))[:, None]
    return _PixelRuns(window, fragments).covered(
        *(np.rint(fractions * shift).astype(np.int64) for shift in (dy, dx))
    )


def _split_candidates_and_clouds(shapes: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_candidate = pc.equal(shapes["cloud"], HOLLOW)
    return shapes.filter(is_candidate), shapes.filter(pc.invert(is_candidate))


def _build_cost_surface(layer: str, canvas: Canvas) -> CostSurface:
    """Build a cost surface where each pixel costs its value and pixels adjacent to nodata are outlets."""
    values = canvas.layer(layer)
    is_valid = ~np.isnan(values)
    cost = np.nan_to_num(values).astype(np.int64)
    return CostSurface(is_valid, cost, neighbourhood_sum(is_valid) < 9, cost)


def _run_bounds() -> tuple[Column, Column, Column, Column]:
    last_columns = F.transform("runs", lambda run: run["x"] + run["length"] - 1)
    return (
        F.array_min("runs.y"),
        F.array_min("runs.x"),
        F.array_max("runs.y"),
        F.array_max(last_columns),
    )


def _assign_to_shadow_path_blocks(fragments: DataFrame, heights: range) -> DataFrame:
    """Emit one row per fragment and block that its shadow can fall on. The path is split into segments about one
    block long, so a high sun needs only a few segments and a low sun at most one per height.
    """
    block_size = blocks.block_size_pixels(fragments)
    top, left, bottom, right = _run_bounds()
    pixels_per_step = F.greatest(F.abs("drift_y"), F.abs("drift_x")) * heights.step
    steps = F.greatest(
        F.lit(1),
        F.least(
            F.floor(F.try_divide(F.lit(block_size), pixels_per_step)),
            F.lit(len(heights)),
        ),
    )
    with_bounds = with_columns_no_pushdown(
        fragments,
        top=top,
        left=left,
        bottom=bottom,
        right=right,
        stretch_m=steps * heights.step,
    )

    def get_segment_blocks(start_m: Column) -> Column:
        end_m = F.least(start_m + F.col("stretch_m") - heights.step, F.lit(heights[-1]))

        def get_block_range(min_col: str, max_col: str, drift_col: str) -> Column:
            shifts = (start_m * F.col(drift_col), end_m * F.col(drift_col))
            bounds = (
                F.col(min_col) + F.least(*shifts) - 1,
                F.col(max_col) + F.greatest(*shifts) + 1,
            )
            return F.sequence(
                *(F.floor(bound / block_size).try_cast("int") for bound in bounds)
            )

        def get_block_row(y: Column) -> Column:
            return F.transform(
                get_block_range("left", "right", "drift_x"),
                lambda x: F.struct(y.alias("y"), x.alias("x")),
            )

        return F.flatten(
            F.transform(get_block_range("top", "bottom", "drift_y"), get_block_row)
        )

    segment_blocks = F.transform(
        F.sequence(F.lit(heights[0]), F.lit(heights[-1]), "stretch_m"),
        get_segment_blocks,
    )
    exploded = with_bounds.withColumn(
        "block", F.explode(F.array_distinct(F.flatten(F.array_compact(segment_blocks))))
    )
    exploded = exploded.select(
        *fragments.columns,
        F.col("block.y").alias("block_y"),
        F.col("block.x").alias("block_x"),
    )
    return exploded.filter((F.col("block_y") >= 0) & (F.col("block_x") >= 0))


class _RasterWindow(NamedTuple):
    """The rectangular region of a raster being processed."""

    top: int
    left: int
    shape: tuple[int, int]


class _PixelRuns:
    """Run-length encoded fragments, indexed within a window that has one padding column on the right."""

    def __init__(self, window: _RasterWindow, fragments: pa.Table):
        run_lists = fragments["runs"].combine_chunks()
        y, x, self._length = (
            field.to_numpy().astype(np.int64) for field in run_lists.flatten().flatten()
        )
        self._y, self._x = y - window.top, x - window.left
        self._height, self._width = window.shape
        self.stride = self._width + 1
        self.fragment = run_lists.value_parent_indices().to_numpy()

    def covered(self, dy: Sequence[int], dx: Sequence[int]) -> np.ndarray:
        """Return a mask of the pixels covered by any run after shifting each fragment by one or more offsets."""
        starts, ends = map(np.ravel, self.shifted(np.asarray(dy), np.asarray(dx)))
        size = self._height * self.stride
        coverage = np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        return coverage.reshape(-1, self.stride)[:, :-1] > 0

    def shifted(self, dy: np.ndarray, dx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's flat start and end index after shifting its fragment, clipped to the window."""
        y = self._y + dy[..., self.fragment]
        x = self._x + dx[..., self.fragment]
        is_inside = (y >= 0) & (y < self._height)
        starts, ends = (
            y * self.stride + np.clip(bound, 0, self._width)
            for bound in (x, x + self._length)
        )
        return starts * is_inside, ends * is_inside


def _count_shadow_overlaps(
    window: _RasterWindow,
    block_shapes: pa.Table,
    fragments: pa.Table,
    heights: np.ndarray,
) -> np.ndarray:
    """Count, per height and fragment, the shifted pixels that overlap cloud (high bits) and dark pixels (low bits)."""
    if not fragments.num_rows:
        return np.zeros((0, 0), np.int64)
    zero_shift = np.zeros(block_shapes.num_rows, np.int64)
    is_dark, is_cloud = (
        _PixelRuns(window, rows).covered(zero_shift, zero_shift)
        for rows in _split_candidates_and_clouds(block_shapes)
    )
    weights = np.where(is_cloud, 2**_COUNT_BITS, is_dark)
    prefix_sums = np.pad(weights.cumsum(axis=1), ((0, 0), (1, 0))).ravel()
    runs = _PixelRuns(window, fragments)
    first_runs = np.flatnonzero(np.diff(runs.fragment, prepend=-1))
    counts = []
    for height_batch in np.array_split(
        heights, 1 + len(heights) * len(runs.fragment) // _LOOKUP_BATCH_SIZE
    ):
        shifts = (
            height_batch[:, None] * fragments[name].to_numpy()
            for name in ("drift_y", "drift_x")
        )
        starts, ends = runs.shifted(
            *((shift + np.sign(shift) * 0.5).astype(np.int64) for shift in shifts)
        )
        counts.append(
            np.add.reduceat(prefix_sums[ends] - prefix_sums[starts], first_runs, axis=1)
        )
    return np.concatenate(counts)
