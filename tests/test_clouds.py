"""Test cloud objects, flood fill and shadow matching against whole-raster references at several block sizes."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from tests.builders import (
    L8_PRODUCT,
    PLANTED_CLOUD,
    PLANTED_SHADOW,
    S2_PRODUCT,
    make_band_rows,
    make_mtl_row,
    make_synthetic_scene,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plain import rasters
from verdance.grids import SHADOW, WATER
from verdance.operators.imagery.bands import layers_for_roles, stack_tiles
from verdance.operators.imagery.blocks import BLOCK_TILES_CONF
from verdance.operators.masking import class_mask, cloud_shapes, shadows
from verdance.operators.masking.cloud_detection import CloudDetection, spectral_stack
from verdance.queries import clouds as cloud_queries
from verdance.queries.common_sql import CALIBRATED, PIXEL_VALUES, MTL
from verdance.scaling.staging import materialize
from verdance.sensors import L8


@pytest.fixture(params=[1, 3, 16])
def block_tiles(request, setting):
    setting(BLOCK_TILES_CONF, request.param)


@pytest.fixture(scope="module")
def stored_masks(data_dir) -> dict:
    return rasters.group_by_product(
        collect_sorted_rows(
            run_sql(
                data_dir,
                f"WITH {PIXEL_VALUES} SELECT product_id, y, x, class FROM classes",
            )
        )
    )


@pytest.fixture(scope="module")
def stored_nir(data_dir) -> dict:
    query = f"""WITH {CALIBRATED}
        SELECT product_id, y, x, stored FROM calibrated WHERE role = 'nir' AND stored IS NOT NULL"""
    return rasters.group_by_product(collect_sorted_rows(run_sql(data_dir, query)))


def make_random_surface(
    seed: int, shape: tuple[int, int], patch_size: int = 4
) -> np.ndarray:
    """Return a raster of random square patches plus per-pixel noise, with values from 0 to 1."""
    rng = np.random.default_rng(seed)
    patches = np.kron(
        rng.random((shape[0] // patch_size + 1, shape[1] // patch_size + 1)),
        np.ones((patch_size, patch_size)),
    )
    return 0.8 * patches[1 : shape[0] + 1, 1 : shape[1] + 1] + 0.2 * rng.random(shape)


def to_pixel_dict(raster: np.ndarray) -> dict:
    return {
        pixel: int(value)
        for pixel, value in np.ndenumerate(raster)
        if not np.isnan(value)
    }


def make_tile_stack(spark, scenes: dict[str, dict[str, np.ndarray]]):
    rows = [
        row
        for product, bands in scenes.items()
        for band, values in bands.items()
        for row in make_band_rows(product, band, values)
    ]
    return materialize(
        stack_tiles(table(spark, "band_tiles", rows), layers_for_roles("mask", "nir"))
    )


def expected_clouds(masks: dict) -> list[tuple]:
    return [
        (product, *rasters.cloud_stats(cloud))
        for product, mask in masks.items()
        for cloud in rasters.clouds(mask)
    ]


def expected_dark_pixels(nir_bands: dict) -> list[tuple]:
    return [
        (product, *pixel, nir[pixel], level)
        for product, nir in nir_bands.items()
        for pixel, level in rasters.find_dark_pixels(nir).items()
    ]


def expected_shadow_matches(
    masks: dict, nir_bands: dict, sun_positions: list[tuple]
) -> list[tuple]:
    return [
        (
            product,
            *min(cloud),
            *rasters.best_shadow_match(
                cloud, masks[product], dark_pixels, elevation, azimuth
            ),
        )
        for product, elevation, azimuth in sun_positions
        for dark_pixels in [rasters.find_dark_pixels(nir_bands.get(product, {}))]
        for cloud in rasters.clouds(masks.get(product, {}))
    ]


def test_cloud_fragments_merge_across_blocks(spark, block_tiles):
    serpentine_mask = np.ones((140, 150))
    serpentine_mask[::2], serpentine_mask[1::4, -1], serpentine_mask[3::4, 0] = 2, 2, 2
    masks = {
        "LC_snake": serpentine_mask[::-1],
        "LC_diagonal": 1 + np.eye(145)[::-1],
        "LC_speckle": np.where(make_random_surface(1, (135, 140)) > 0.55, 2, 1),
        "LC_clear": np.ones((20, 20)),
    }
    tiles_df = make_tile_stack(
        spark, {product: {"MASK": mask} for product, mask in masks.items()}
    )
    actual_df = cloud_shapes.measure_clouds(
        cloud_shapes.cloud_fragments(tiles_df)
    ).drop("cloud")
    assert_same_rows(
        actual_df,
        expected_clouds(
            {product: to_pixel_dict(mask) for product, mask in masks.items()}
        ),
    )


def test_flood_fill_propagates_across_blocks(spark, block_tiles):
    basin = np.full((140, 150), 100.0)
    basin[[0, -1]], basin[:, [0, -1]], basin[139, 148] = 9000, 9000, 700
    with_nodata = np.round(make_random_surface(2, (135, 140)) * 3000 - 500)
    with_nodata[32:48, 48:64], with_nodata[100, 100], with_nodata[128, 16] = (
        np.nan,
        np.nan,
        np.nan,
    )
    nir_bands = {
        "LC_bowl": basin,
        "LC_holed": with_nodata,
        "LC_pixel": np.array([[5.0]]),
    }
    actual_df = shadows.shadow_candidates(
        make_tile_stack(
            spark, {product: {"B5": nir} for product, nir in nir_bands.items()}
        )
    )
    assert_same_rows(
        actual_df,
        expected_dark_pixels(
            {product: to_pixel_dict(nir) for product, nir in nir_bands.items()}
        ),
    )


def test_shadow_matching_across_sun_positions(spark, block_tiles):
    sun_positions = [
        ("LC_0", 62.0, 141.0),
        ("LC_1", 35.0, -20.0),
        ("LC_2", 9.0, 255.0),
        ("LC_3", 1e-9, 10.0),
        ("LC_4", 90.0, 0.0),
    ]
    scenes = {
        product: {
            "MASK": np.where(make_random_surface(seed, (50, 60), 6) > 0.72, 2, 1),
            "B5": np.round(make_random_surface(9 + seed, (50, 60), 5) * 3000),
        }
        for seed, (product, *_) in enumerate([*sun_positions, ("LC_night",)])
    }
    angle_rows = [
        (product, 90 - elevation, azimuth)
        for product, elevation, azimuth in [*sun_positions, ("LC_night", -4.0, 5.0)]
    ]
    actual_df = class_mask.estimate_cloud_heights(
        make_tile_stack(spark, scenes),
        table(
            spark,
            "product_id string, sun_zenith double, sun_azimuth double",
            angle_rows,
        ),
    )
    masks, nir_bands = (
        {product: to_pixel_dict(bands[band]) for product, bands in scenes.items()}
        for band in ("MASK", "B5")
    )
    assert_same_rows(
        actual_df, expected_shadow_matches(masks, nir_bands, sun_positions)
    )


def test_smoothing_and_buffering_are_independent_of_block_boundaries(
    spark, block_tiles
):
    mask = np.where(
        make_random_surface(3, (50, 55)) > 0.8,
        2,
        np.where(make_random_surface(4, (50, 55), 1) > 0.1, 1, 0),
    )
    pixels = {pixel: value for pixel, value in to_pixel_dict(mask).items() if value}
    expected = []
    core_pixels = [
        pixel
        for pixel in pixels
        if sum(
            pixels.get(neighbour) == 2
            for neighbour in [pixel, *rasters.neighbour_pixels(*pixel)]
        )
        >= 5
    ]
    for pixel in pixels:
        min_distance = min(math.dist(pixel, core) for core in core_pixels)
        pixel_sizes = ((L8_PRODUCT, 30), (S2_PRODUCT, 20))
        expected += [
            (product, *pixel, min_distance == 0, min_distance * size)
            for product, size in pixel_sizes
            if min_distance * size <= 150
        ]
    tiles_df = make_tile_stack(
        spark, {L8_PRODUCT: {"MASK": mask}, S2_PRODUCT: {"MASK": mask}}
    )
    assert_same_rows(cloud_shapes.smooth_and_buffer(tiles_df), expected)


def test_cloud_objects_query_matches_reference(spark, data_dir, stored_masks):
    assert_same_rows(
        cloud_queries.cloud_objects(spark, data_dir), expected_clouds(stored_masks)
    )


def test_shadow_candidates_query_matches_reference(spark, data_dir, stored_nir):
    assert_same_rows(
        cloud_queries.shadow_candidates(spark, data_dir),
        expected_dark_pixels(stored_nir),
    )


def test_cloud_shadows_query_matches_reference(
    spark, data_dir, stored_masks, stored_nir
):
    query = f"""WITH {MTL} SELECT product_id, sun_elevation, sun_azimuth FROM mtl_scenes
                    WHERE sun_elevation > 0 AND sun_azimuth IS NOT NULL"""
    expected = expected_shadow_matches(
        stored_masks, stored_nir, collect_sorted_rows(run_sql(data_dir, query))
    )
    assert_same_rows(cloud_queries.match_cloud_shadows(spark, data_dir), expected)


def test_all_candidates_are_cloud_when_scene_has_no_clear_land(spark):
    overcast_rows = [
        row
        for band, values in make_synthetic_scene().items()
        for row in make_band_rows(L8_PRODUCT, band, values[10:20, 70:80])
    ]
    stack_df = spectral_stack(
        table(spark, "band_tiles", overcast_rows),
        table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)]),
    )
    assert (
        collect_sorted_rows(
            CloudDetection(stack_df).pixels(), "probability", "is_cloud"
        )
        == [(None, True)] * 100
    )


def test_synthetic_scene_mask_has_all_six_classes(spark, setting):
    setting(BLOCK_TILES_CONF, 2)
    tile_rows = [
        row
        for band, values in make_synthetic_scene().items()
        for row in make_band_rows(L8_PRODUCT, band, values)
    ]
    masks_df = class_mask.build_class_masks(
        table(spark, "band_tiles", tile_rows),
        table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)]),
    )
    class_by_pixel = {
        (y, x): class_name
        for y, x, class_name in collect_sorted_rows(
            class_mask.explode_mask_pixels(masks_df), "y", "x", "class_name"
        )
    }
    assert len(class_by_pixel) == 60 * 100
    row_classes = [class_by_pixel[17, x] for x in (19, 20, 55, 56, 64, 65, 90, 91)]
    assert row_classes == [
        "clear",
        "shadow",
        "shadow",
        "clear",
        "clear",
        "cloud",
        "cloud",
        "clear",
    ]
    assert [class_by_pixel[pixel] for pixel in [(50, 15), (50, 85), (59, 50)]] == [
        "water",
        "snow",
        "fill",
    ]


def test_lake_is_not_matched_as_shadow_and_shadowed_soil_is_not_water(spark):
    """The lake lies between the cloud and its shadow and could fit the whole cloud. Both soil patches resemble water."""
    scene = make_synthetic_scene()
    soil_dns = (900, 900, 900, 880, 860, 1000, 800, 10, 24_000, 24_000)
    for values, soil_dn in zip(scene.values(), soil_dns):
        values[8:26, 49:68] = values[46, 12]
        values[12:16, 28:40] = values[34:38, 20:24] = soil_dn
    tiles_df = table(
        spark,
        "band_tiles",
        [
            row
            for band in scene
            for row in make_band_rows(L8_PRODUCT, band, scene[band])
        ],
    )
    files_df = table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)])
    classes_df = class_mask.classify(
        materialize(spectral_stack(tiles_df, files_df, [L8])), files_df, [L8]
    ).classes
    class_counts = Counter(
        value for mask in classes_df.toArrow()["mask"].to_pylist() for value in mask
    )
    assert (class_counts[SHADOW], class_counts[WATER]) == (
        PLANTED_SHADOW + 4 * 2,
        18 * 19 + 10 * 10 + 4 * 4,
    )


def test_wide_scene_shadows_agree_with_supplied_masks(spark, data_root):
    input_dfs = (
        spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")
        for name in ("wide_tiles", "wide_files")
    )
    report_pdf = class_mask.mask_agreement(*input_dfs).toPandas()
    is_supplied = report_pdf.supplied_class == "shadow"
    is_detected = report_pdf.detected_class == "shadow"
    true_positives = report_pdf.n_pixels[is_supplied & is_detected].sum()
    assert (
        true_positives > 0.7 * report_pdf.n_pixels[is_supplied].sum()
        and true_positives > 0.85 * report_pdf.n_pixels[is_detected].sum()
    )


def test_mask_agreement_when_supplied_mask_marks_upper_half_clear(spark):
    bands = {**make_synthetic_scene(), "MASK": np.ones((30, 100))}
    tile_rows = [
        row
        for band, values in bands.items()
        for row in make_band_rows(L8_PRODUCT, band, values)
    ]
    input_dfs = table(spark, "band_tiles", tile_rows * 2), table(
        spark, "scene_files", [make_mtl_row(L8_PRODUCT)]
    )
    expected_counts = dict(
        clear=3000 - PLANTED_CLOUD - PLANTED_SHADOW,
        cloud=PLANTED_CLOUD,
        shadow=PLANTED_SHADOW,
    )
    assert collect_sorted_rows(class_mask.mask_agreement(*input_dfs)) == [
        ("l8", "clear", class_name, n, n / 3000)
        for class_name, n in expected_counts.items()
    ]


def test_full_class_mask_covers_supplied_clouds_at_any_block_size(
    spark, data_dir, stored_masks, setting
):
    masks_df = cloud_queries.full_class_mask(spark, data_dir)
    setting(BLOCK_TILES_CONF, 1)
    assert_same_rows(cloud_queries.full_class_mask(spark, data_dir), masks_df)
    actual = collect_sorted_rows(masks_df, "product_id", "y", "x", "pixel_class")
    assert len({row[:3] for row in actual}) == len(actual)
    class_pairs = np.array(
        [
            (stored_masks.get(product, {}).get((y, x)) or 0, detected)
            for product, y, x, detected in actual
            if detected
        ]
    )
    assert (class_pairs[class_pairs[:, 0] == 2, 1] == 2).mean() > 0.95
    assert np.isin(class_pairs[class_pairs[:, 0] == 3, 1], (2, 3)).mean() > 0.75
    assert (
        class_pairs[(class_pairs[:, 1] == 1) & (class_pairs[:, 0] > 0), 0] == 1
    ).mean() > 0.95
