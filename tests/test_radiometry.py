"""Tests for metadata parsing, band stacking, calibration and EVI, using worked examples."""

from __future__ import annotations

import math
from datetime import date

import numpy as np
import pytest

from tests.builders import (
    L7_PRODUCT,
    L8_PRODUCT,
    S2_PRODUCT,
    make_band_rows,
    make_mtl_row,
    collect_sorted_rows,
    table,
)
from verdance.operators.imagery import bands, calibration, vegetation
from verdance.sensors import L7
from verdance.sources import landsat_metadata


def test_parses_malformed_mtl_metadata(spark):
    # Synthetic metadata with duplicate keys, unparseable numbers and a truncated last line.
    mtl_text = (
        'GROUP = A\r\n  ORIGIN = "a = b"\r\n\tSUN_AZIMUTH="-12.5" \r\n SUN_AZIMUTH = 3\r\nSUN_ELEVATION = N/A\r\n'
        "SUN_ELEVATION = 40\r\nDATE_ACQUIRED = 2018-06-04\r\nRADIANCE_MULT_BAND_6_VCID_1 = 6.7E-02\r\n"
        "radiance_add_BAND_6_VCID_1 = 1\r\nQUANTIZE_CAL_MAX_BAND_1 = 255\r\nRADIANCE_MULT_BAND_1 = 4d\r\n"
        "K1_CONSTANT_BAND_9"
    )
    rows = [dict(make_mtl_row(L7_PRODUCT), file_text=mtl_text)] * 2 + [
        dict(make_mtl_row(L8_PRODUCT), file_text=None)
    ]
    metadata = landsat_metadata.read_mtl(table(spark, "scene_files", rows))
    columns = (
        "band",
        "radiance_mult",
        "radiance_add",
        "quantize_cal_max",
        "sun_elevation",
        "sun_azimuth",
        "date_acquired",
    )
    assert collect_sorted_rows(
        landsat_metadata.build_calibration_table(metadata), *columns
    ) == [
        ("B1", None, None, 255, None, -12.5, date(2018, 6, 4)),
        ("B6_VCID_1", 0.067, None, None, None, -12.5, date(2018, 6, 4)),
    ]
    assert collect_sorted_rows(landsat_metadata.find_incomplete_metadata(metadata)) == [
        (L7_PRODUCT, list(L7.stack_bands), True)
    ]


def test_sentinel_bands_are_resampled_to_20_metres(spark):
    rng = np.random.default_rng(3)
    band_specs = {"B02": (10, (81, 71)), "B05": (20, (35, 41)), "B01": (60, (17, 18))}
    native = {
        band: rng.choice([0, 32767, np.nan, *range(1, 30)], shape)
        for band, (_, shape) in band_specs.items()
    }
    rows = [
        row
        for band, (resolution_m, _) in band_specs.items()
        for row in make_band_rows(S2_PRODUCT, band, native[band], resolution_m)
    ]
    rows[6]["cells"].pop()
    native["B02"][16:32, 16:32] = 0
    resampled = [
        native["B02"][1::2, 1::2],
        native["B05"],
        np.kron(native["B01"], np.ones((3, 3))),
    ]
    valid_pixels = [
        {pixel: int(v) for pixel, v in np.ndenumerate(raster) if 0 < v < 32767}
        for raster in resampled
    ]
    stacked = bands.stack_band_pixels(
        table(spark, "band_tiles", rows + rows[:9]), bands.SENTINEL_BANDS
    )
    assert collect_sorted_rows(stacked, "y", "x", "b02", "b05", "b01") == [
        (*pixel, *(band.get(pixel) for band in valid_pixels))
        for pixel in sorted(set().union(*valid_pixels))
    ]


def test_reflectance_of_modern_and_legacy_products(spark):
    no_sun_product = L8_PRODUCT[:-2] + "T2"
    no_metadata_product = L8_PRODUCT[:-2] + "RT"
    tiles = [
        row
        for product_id in (L8_PRODUCT, no_sun_product, no_metadata_product)
        for row in make_band_rows(product_id, "B1", [[10_000, 0, 1000]])
    ]
    modern_metadata = dict(REFLECTANCE_MULT_BAND_1=2e-5, REFLECTANCE_ADD_BAND_1=-0.1)
    legacy_metadata = dict(
        REFLECTANCE_MULT_BAND_1=None,
        RADIANCE_MULT_BAND_1=0.8,
        RADIANCE_ADD_BAND_1=-7,
        EARTH_SUN_DISTANCE=1.01,
    )
    files = [
        make_mtl_row(L8_PRODUCT, **modern_metadata),
        make_mtl_row(no_sun_product, SUN_ELEVATION=0),
        make_mtl_row(L7_PRODUCT, **legacy_metadata),
    ]
    tiles += make_band_rows(L7_PRODUCT, "B10", [[100]])
    tiles_df = table(spark, "band_tiles", tiles)
    band_calibration = calibration.Calibration(
        table(spark, "scene_files", files), calibration.LANDSAT_REFLECTIVE
    )
    assert collect_sorted_rows(
        calibration.toa_reflectance(tiles_df, band_calibration), "product_id", "x", "b1"
    ) == [
        (L8_PRODUCT, 0, 2000),
        (L8_PRODUCT, 2, -1600),
        (L7_PRODUCT, 0, round(1e4 * math.pi * 73 * 1.01**2 / (1997 * 0.5))),
    ]
    assert collect_sorted_rows(band_calibration.failures(tiles_df)) == [
        (no_metadata_product, "no_metadata"),
        (no_sun_product, "no_sun"),
    ]


def test_brightness_temperature_uses_default_constants_and_is_null_without_radiance(
    spark,
):
    tiles = make_band_rows(L7_PRODUCT, "B61", [[10, 1]]) + make_band_rows(
        L7_PRODUCT, "B62", [[5]]
    )
    files = [
        make_mtl_row(
            L7_PRODUCT,
            RADIANCE_MULT_BAND_6_VCID_1=1,
            RADIANCE_ADD_BAND_6_VCID_1=-1,
            SUN_ELEVATION=-5,
        )
    ]
    temperature_df = calibration.brightness_temperature(
        table(spark, "band_tiles", tiles), table(spark, "scene_files", files)
    )
    assert collect_sorted_rows(temperature_df, "band", "x", "radiance", "celsius") == [
        ("B6_VCID_1", 0, 9, pytest.approx(23.937, abs=1e-3)),
        ("B6_VCID_1", 1, 0, None),
        ("B6_VCID_2", 0, None, None),
    ]


def test_saturation_limits_come_from_metadata_or_sensor_defaults(spark):
    tiles = make_band_rows(L7_PRODUCT, "B30", [[254, 255]]) + make_band_rows(
        L8_PRODUCT, "B2", [[255, 4095]]
    )
    files = [make_mtl_row(L8_PRODUCT, QUANTIZE_CAL_MAX_BAND_2=4095)]
    saturated_df = calibration.saturated_pixels(
        table(spark, "band_tiles", tiles), table(spark, "scene_files", files)
    )
    assert collect_sorted_rows(saturated_df) == [
        (L8_PRODUCT, 0, 1, True, False, False),
        (L7_PRODUCT, 0, 1, False, False, True),
    ]


def test_evi_and_status_match_worked_examples(spark):
    cases = [
        (500, 1000, 4000, 1, "ok", pytest.approx(0.461538, abs=1e-6)),
        (400, 500, 3000, 4, "ok", pytest.approx(0.480769, abs=1e-6)),
        (400, 500, 3000, 5, "ok", pytest.approx(0.480769, abs=1e-6)),
        (1000, 500, 4500, 1, "ok", 1.0),
        (500, 1000, 4000, 2, "cloud", None),
        (500, 1000, 4000, 3, "shadow", None),
        (500, 1000, 4000, np.nan, "no_mask", None),
        (500, 2000, 2000, 1, "out_of_range", None),
        (1500, 500, 6000, 1, "out_of_range", None),
        (2000, 100, 4400, 1, "undefined", None),
    ]
    nodata_cases = [(32767, 3000, 1000, 1), (500, 0, 1000, 1)]
    layers = zip(("B02", "B04", "B08", "MASK"), zip(*cases, *nodata_cases))
    tiles = table(
        spark,
        "band_tiles",
        [
            row
            for band, values in layers
            for row in make_band_rows(S2_PRODUCT, band, [values])
        ],
    )
    stack = calibration.calibrated_stack(
        tiles,
        table(spark, "scene_files", []),
        bands.layers_for_roles(*vegetation.EVI_ROLES),
    )
    assert collect_sorted_rows(vegetation.masked_evi(stack), "x", "status", "evi") == [
        (x, *case[4:]) for x, case in enumerate(cases)
    ]
    [(cells,)] = collect_sorted_rows(vegetation.evi_tiles(stack), "cells")
    assert cells == [case[5] for case in cases] + [None] * (256 - len(cases))
