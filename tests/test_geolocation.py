"""Test projection, warping, sun and view angles, and field cloud cover against independent implementations."""

from __future__ import annotations

from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    L8_PRODUCT,
    make_band_rows,
    make_fields_df,
    make_mtl_row,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plain import earth, geometry, rasters
from verdance.operators.analysis import zonal
from verdance.operators.imagery import angles
from verdance.operators.imagery.bands import layers_for_roles, stack_tiles
from verdance.operators.imagery.calibration import toa_reflectance_by_local_sun
from verdance.operators.imagery.warp import warp
from verdance.operators.spatial import projection
from verdance.operators.spatial.shapes import live_fields
from verdance.queries import bands as band_queries
from verdance.queries import field_series as field_queries
from verdance.queries.common_sql import CALIBRATED, PIXEL_VALUES, MTL
from verdance.sources.landsat_metadata import read_mtl
from verdance.sources.tables import read_input, read_inputs

GEOREFERENCES = {
    "temperate": (32633, 365_415.0, 5_045_535.0),
    "southern": (32723, 177_000.0, 8_339_490.0),
    "south of the equator in a northern zone": (32620, 595_635.0, -2_990_325.0),
    "arctic and far from the meridian": (32633, 750_000.0, 8_900_000.0),
    "across the antimeridian": (32660, 735_900.0, 4_988_000.0),
}


@pytest.fixture(scope="module")
def places(data_dir) -> dict:
    query = "SELECT DISTINCT product_id, epsg, origin_x, origin_y, if(sensor = 'sentinel', 20, 30) FROM band_tiles"
    return {row[0]: row[1:] for row in collect_sorted_rows(run_sql(data_dir, query))}


@pytest.fixture(scope="module")
def red_pixels(data_dir) -> dict:
    query = f"WITH {PIXEL_VALUES} SELECT product_id, y, x, raw FROM counts WHERE role = 'red'"
    return rasters.group_by_product(collect_sorted_rows(run_sql(data_dir, query)))


def pixel_centres_lon_lat(pixels, georef: tuple) -> tuple[np.ndarray, np.ndarray]:
    (epsg, west, north, pixel_size), (y, x) = georef, np.array(list(pixels)).T
    return earth.from_utm(
        west + (x + 0.5) * pixel_size, north - (y + 0.5) * pixel_size, epsg
    )


def reference_warp(product: str, values: dict, georef: tuple) -> list[tuple]:
    """Warp a scene by projecting every target pixel in its padded bounding box onto the source grid."""
    (epsg, west, north, pixel_size), (lon, lat) = georef, pixel_centres_lon_lat(
        values, georef
    )
    lon = lon[0] + (lon - lon[0] + 180) % 360 - 180
    axis_ranges = [
        np.arange(int(axis.min()) - 12, int(axis.max()) + 12)
        for axis in ((90 - lat) * 4096, (lon + 180) * 4096)
    ]
    y, x = (axis.ravel() for axis in np.meshgrid(*axis_ranges))
    easting, northing = earth.to_utm(
        (x + 0.5) / 4096 - 180, 90 - (y + 0.5) / 4096, epsg
    )
    source_pixels = zip(
        *(
            np.floor(offset_m / pixel_size).astype(int).tolist()
            for offset_m in (north - northing, easting - west)
        )
    )
    pixel_mapping = zip(y.tolist(), (x % (360 * 4096)).tolist(), source_pixels)
    return [
        (product, target_y, target_x, *source, values[source])
        for target_y, target_x, source in pixel_mapping
        if source in values
    ]


def cloud_cover(product: str, mask: dict, georef: tuple, geoms: dict) -> list[tuple]:
    (lon, lat), classes, rows = (
        pixel_centres_lon_lat(mask, georef),
        np.array(list(mask.values())),
        [],
    )
    for field_id, shape in geoms.items():
        inside = np.zeros(len(lon), bool)
        for rings in shape:
            odd_crossings = np.zeros(len(lon), bool)
            for ring in rings:
                for (x1, y1), (x2, y2) in zip(ring, np.roll(ring, 1, axis=0)):
                    if y1 != y2:
                        odd_crossings ^= ((y1 > lat) != (y2 > lat)) & (
                            lon < x1 + (lat - y1) * (x2 - x1) / (y2 - y1)
                        )
            inside |= odd_crossings
        if len(field_classes := classes[inside & (classes > 0)]):
            masked_counts = int((field_classes == 2).sum()), int(
                (field_classes == 3).sum()
            )
            rows.append(
                (
                    field_id,
                    product,
                    len(field_classes),
                    *masked_counts,
                    1 - sum(masked_counts) / len(field_classes),
                )
            )
    return rows


def parse_float_shapes(geoms: dict) -> dict:
    parsed = {key: geometry.parse_wkt(wkt) for key, wkt in geoms.items()}
    return {
        key: [[np.array(ring, float) for ring in rings] for rings in shape]
        for key, shape in parsed.items()
        if shape
    }


def test_forward_and_inverse_projection_are_accurate_to_a_millimetre(spark):
    rng = np.random.default_rng(4)
    zone = rng.integers(2, 60, 300)
    lat = rng.uniform(-80, 84, 300)
    lon = zone * 6 - 183 + rng.uniform(-5, 5, 300)
    epsg = zone + rng.choice([32600, 32700], 300)
    rows = zip(
        lon.tolist(),
        lat.tolist(),
        epsg.tolist(),
        *(axis.tolist() for axis in earth.to_utm(lon, lat, epsg)),
    )
    points_df = table(spark, "x double, y double, epsg int, e double, n double", rows)
    actual_pdf = projection.with_lon_lat(
        projection.with_utm(points_df, F.col("x"), F.col("y")), F.col("e"), F.col("n")
    ).toPandas()
    assert (
        np.hypot(
            actual_pdf.easting - actual_pdf.e, actual_pdf.northing - actual_pdf.n
        ).max()
        < 1e-4
    )
    assert (
        np.hypot(actual_pdf.lon - actual_pdf.x, actual_pdf.lat - actual_pdf.y).max()
        * 111_000
        < 1e-3
    )
    assert earth.to_utm(23.0, 45.0, 32634) == pytest.approx(
        (657_630.64, 4_984_896.17), abs=0.01
    )
    assert earth.to_utm(-48.0, -15.0, 32723) == pytest.approx(
        (177_349.04, 8_339_486.31), abs=0.01
    )


def test_warp_has_no_missing_or_duplicate_target_pixels(spark):
    rows, expected = [], []
    values = {(y, x): float(100 * y + x) for y in range(32) for x in range(48)}
    for name, georef in GEOREFERENCES.items():
        for tile_y, tile_x in np.ndindex(2, 3):
            cells = [
                values[16 * tile_y + y, 16 * tile_x + x] for y, x in np.ndindex(16, 16)
            ]
            rows.append((name, tile_y, tile_x, cells, *georef, 30))
        expected += reference_warp(name, values, (*georef, 30))
    schema = "product_id string, tile_y int, tile_x int, cells array<float>, epsg int, origin_x double, origin_y double"
    assert_same_rows(warp(table(spark, f"{schema}, pixel_m int", rows)), expected)
    assert {0, 360 * 4096 - 1} <= {row[2] for row in expected}


def test_reproject_evi_query_matches_reference(spark, data_dir, places):
    query = f"""WITH {CALIBRATED}
        SELECT product_id, y, x, evi FROM indexed WHERE class NOT IN (2, 3) AND evi > 0 AND evi <= 1"""
    valid_evi = rasters.group_by_product(collect_sorted_rows(run_sql(data_dir, query)))
    expected = [
        row
        for product, values in valid_evi.items()
        for row in reference_warp(product, values, places[product])
    ]
    assert_same_rows(band_queries.reproject_evi(spark, data_dir), expected)


@pytest.mark.parametrize("place", GEOREFERENCES.values(), ids=GEOREFERENCES)
def test_field_cloud_cover_across_georeferences(spark, place):
    mask = np.random.default_rng(5).integers(0, 6, (40, 44))
    lon, lat = (
        np.round(axis, 6)
        for axis in pixel_centres_lon_lat([(8, 5), (30, 38), (16, 32)], (*place, 30))
    )
    geoms = {
        i: geometry.box_wkt(
            lon[i] - 0.002, lat[i] - 0.001, lon[i] + 0.001, lat[i] + 0.002
        )
        for i in range(3)
    }
    geoms[3] = geometry.box_wkt(lon[0] - 20, lat[0] - 5, lon[0], lat[0])
    tiles_df = table(
        spark,
        "band_tiles",
        make_band_rows(L8_PRODUCT, "MASK", mask, epsg=place[0], origin=place[1:]),
    )
    field_boxes = zonal.store_field_boxes(live_fields(make_fields_df(spark, geoms)))
    expected = cloud_cover(
        L8_PRODUCT, dict(np.ndenumerate(mask)), (*place, 30), parse_float_shapes(geoms)
    )
    assert len(expected) == len(geoms)
    assert_same_rows(
        zonal.field_cloud_cover(
            stack_tiles(tiles_df, layers_for_roles("mask")), field_boxes
        ),
        expected,
    )


def test_field_cloud_cover_query_matches_reference(spark, data_dir, places):
    active_fields_df = read_input(spark, data_dir, "field_shapes").where(
        "layer <> 'points' AND deleted = 'F'"
    )
    shapes = parse_float_shapes(
        dict(collect_sorted_rows(active_fields_df, "field_id", "geom"))
    )
    expected = []
    query = f"WITH {PIXEL_VALUES} SELECT product_id, y, x, class FROM classes WHERE class BETWEEN 1 AND 5"
    for product, mask in rasters.group_by_product(
        collect_sorted_rows(run_sql(data_dir, query))
    ).items():
        corner = np.ravel(pixel_centres_lon_lat([(0, 0)], places[product]))
        nearby_shapes = {
            key: shape
            for key, shape in shapes.items()
            if np.abs(shape[0][0][0] - corner).max() < 1
        }
        expected += cloud_cover(product, mask, places[product], nearby_shapes)
    assert_same_rows(field_queries.field_cloud_cover(spark, data_dir), expected)


def test_sun_angles_query_matches_reference(spark, data_dir, places, red_pixels):
    query = f"""WITH {MTL} SELECT product_id, date_acquired || ' ' || value[:8]
                    FROM mtl JOIN mtl_scenes USING (product_id) WHERE key = 'SCENE_CENTER_TIME'"""
    scene_times = dict(collect_sorted_rows(run_sql(data_dir, query)))
    actual_pdf = band_queries.landsat_sun_angles(spark, data_dir).toPandas()
    assert set(actual_pdf.product_id) == scene_times.keys() & red_pixels.keys()
    assert actual_pdf.sun_azimuth.between(0, 360, inclusive="left").all()
    for product, scene_pdf in actual_pdf.groupby("product_id"):
        pixels = list(zip(scene_pdf.y, scene_pdf.x))
        assert sorted(pixels) == sorted(red_pixels[product])
        expected_enu = earth.sun_direction_enu(
            *pixel_centres_lon_lat(pixels, places[product]),
            datetime.fromisoformat(scene_times[product]),
        )
        zenith = np.radians(scene_pdf.sun_zenith)
        azimuth = np.radians(scene_pdf.sun_azimuth)
        actual_enu = np.array(
            [
                np.sin(zenith) * np.sin(azimuth),
                np.sin(zenith) * np.cos(azimuth),
                np.cos(zenith),
            ]
        )
        assert (
            np.degrees(np.linalg.norm(actual_enu - expected_enu, axis=0)).max() < 0.03
        )


def test_sun_angles_across_georeferences_require_valid_scene_time(spark):
    scene_times = {f"LC08_{i}": '"23:59:30.25Z"' for i in range(len(GEOREFERENCES))} | {
        "LC08_late": "24:10:00Z",
        "LC08_none": None,
    }
    georefs = dict(zip(scene_times, [*GEOREFERENCES.values()] * 2))
    tile_rows = [
        make_band_rows(product, "B4", [[0, 5000]], epsg=georef[0], origin=georef[1:])[0]
        for product, georef in georefs.items()
    ]
    files_df = table(
        spark,
        "scene_files",
        [
            make_mtl_row(product, SCENE_CENTER_TIME=scene_time)
            for product, scene_time in scene_times.items()
        ],
    )
    tiles_df = table(spark, "band_tiles", tile_rows * 2)
    actual = collect_sorted_rows(
        angles.landsat_sun_angles(
            stack_tiles(tiles_df, layers_for_roles("red")), read_mtl(files_df)
        )
    )
    assert [row[:3] for row in actual] == [
        (f"LC08_{i}", 0, 1) for i in range(len(GEOREFERENCES))
    ]
    for product, _, _, zenith, azimuth in actual:
        east, north, up = earth.sun_direction_enu(
            *pixel_centres_lon_lat([(0, 1)], (*georefs[product], 30)),
            datetime(2018, 6, 12, 23, 59, 30),
        )
        assert (zenith, azimuth) == pytest.approx(
            np.degrees([*np.arccos(up), *np.arctan2(east, north)]) % 360, abs=0.05
        )
    daytime_reflectance = {
        product: round(2500 / np.cos(np.radians(zenith)))
        for product, _, _, zenith, _ in actual
        if zenith < 90
    }
    assert 0 < len(daytime_reflectance) < len(actual)
    assert (
        dict(
            collect_sorted_rows(
                toa_reflectance_by_local_sun(tiles_df, files_df), "product_id", "b4"
            )
        )
        == daytime_reflectance
    )


def test_toa_reflectance_uses_per_pixel_sun_zenith(spark, data_dir):
    query = f"""WITH {CALIBRATED} SELECT product_id, y, x, reflectance * sin(radians(sun_elevation)) AS overhead
                    FROM calibrated JOIN mtl_scenes USING (product_id) WHERE band = 'B4' AND reflectance IS NOT NULL"""
    actual_pdf = (
        band_queries.toa_reflectance_by_local_sun(spark, data_dir)
        .where("b4 IS NOT NULL")
        .toPandas()
    )
    expected_pdf = run_sql(data_dir, query).to_pandas()
    joined_pdf = actual_pdf.merge(expected_pdf).merge(
        band_queries.landsat_sun_angles(spark, data_dir).toPandas()
    )
    assert len(actual_pdf) == len(expected_pdf) and len(joined_pdf) > 0.9 * len(
        expected_pdf
    )
    assert (
        joined_pdf.b4
        - 1e4 * joined_pdf.overhead / np.cos(np.radians(joined_pdf.sun_zenith))
    ).abs().max() <= 0.5 + 1e-6


def test_view_angles_query_uses_swath_centre_lines(spark, data_dir, red_pixels):
    actual_pdf = band_queries.landsat_view_angles(spark, data_dir).toPandas()
    assert len(actual_pdf) == sum(
        len(pixels) for product, pixels in red_pixels.items() if product.startswith("L")
    )
    centre_lines_pdf = run_sql(
        data_dir,
        """SELECT DISTINCT product_id, origin_x, origin_y, (ul_x + ur_x) / 2 AS first_x, (ul_y + ur_y) / 2 AS first_y,
                  (ll_x + lr_x) / 2 - first_x AS east, (ll_y + lr_y) / 2 - first_y AS north
           FROM swath_corners JOIN band_tiles USING (product_id)
           WHERE isfinite(east) AND isfinite(north) AND (east <> 0 OR north <> 0)""",
    ).to_pandas()
    assert actual_pdf.from_corners.equals(
        actual_pdf.product_id.isin(centre_lines_pdf.product_id)
    )
    joined_pdf = actual_pdf.merge(centre_lines_pdf)
    track_vector = (joined_pdf.east + 1j * joined_pdf.north).to_numpy()
    pixel_centre = (
        joined_pdf.origin_x
        + 30 * (joined_pdf.x + 0.5)
        + 1j * (joined_pdf.origin_y - 30 * (joined_pdf.y + 0.5))
    )
    offset_to_track = (
        1j
        * track_vector
        * (
            (joined_pdf.first_x + 1j * joined_pdf.first_y - pixel_centre).to_numpy()
            / track_vector
        ).imag
    )
    approx_zenith = np.degrees(
        np.arctan(abs(offset_to_track) / 705_000) + abs(offset_to_track) / 6_371_000
    )
    assert (
        np.allclose(joined_pdf.view_zenith, approx_zenith, rtol=0.01)
        and joined_pdf.view_zenith.max() > 5
    )
    grid_bearing_diff = (
        joined_pdf.view_azimuth
        - np.degrees(np.arctan2(offset_to_track.real, offset_to_track.imag))
        + 180
    ) % 360 - 180
    assert abs(grid_bearing_diff).max() < 5


def test_swath_centre_lines_skip_invalid_corners(spark):
    valid_corners = (0.0, 10.0, 4.0, 12.0, -2.0, 0.0, 2.0, 2.0)
    corner_rows = [("sound", *valid_corners)] * 2 + [("zero", *[0.0] * 8)]
    corner_rows += [
        (str(value), *valid_corners[:-1], value)
        for value in (None, float("nan"), float("inf"), -float("inf"))
    ]
    centre_lines_df = angles.swath_centre_lines(
        table(spark, "swath_corners", corner_rows)
    )
    assert collect_sorted_rows(centre_lines_df.select("product_id", "line.*")) == [
        ("sound", 2.0, 11.0, -2.0, -10.0)
    ]


def test_view_angles_without_swath_corners(spark, data_dir, red_pixels):
    tiles_df, files_df = read_inputs(spark, data_dir, "band_tiles", "scene_files")
    stack_df = stack_tiles(
        tiles_df.where("sensor <> 'sentinel'"), layers_for_roles("red")
    )
    actual_pdf = angles.landsat_view_angles(stack_df, read_mtl(files_df)).toPandas()
    pixel_counts = {
        product: len(pixels)
        for product, pixels in red_pixels.items()
        if product.startswith("L")
    }
    assert actual_pdf.groupby("product_id").size().to_dict() == pixel_counts
    night_scenes_pdf = run_sql(
        data_dir,
        f"WITH {MTL} SELECT product_id FROM mtl_scenes WHERE sun_elevation <= 0",
    ).to_pandas()
    track_tilt = (actual_pdf.view_azimuth % 180 - 90) * np.where(
        actual_pdf.product_id.isin(night_scenes_pdf.product_id), -1, 1
    )
    assert (
        actual_pdf.view_zenith.between(0, 1).all() and track_tilt.between(8, 25).all()
    )


def test_view_angles_across_full_swath_width(spark):
    tile_rows = [
        dict(
            make_band_rows(L8_PRODUCT, "B4", [[1]], origin=(407_825.0, 5_000_000.0))[0],
            tile_x=x,
        )
        for x in (0, 192, 384)
    ]
    stack_df = stack_tiles(
        table(spark, "band_tiles", tile_rows), layers_for_roles("red")
    )
    actual_df = angles.landsat_view_angles(
        stack_df, read_mtl(table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)]))
    )
    west, nadir, east = collect_sorted_rows(
        actual_df, "x", "view_zenith", "view_azimuth"
    )
    assert nadir[1] == pytest.approx(0, abs=1e-6)
    assert west[1] == pytest.approx(east[1]) == pytest.approx(8, abs=0.3)
    assert (west[2], east[2]) == pytest.approx((104.3, 284.3), abs=1)


def test_sentinel_angle_queries_match_reference(spark, data_dir, red_pixels):
    expected_nodes, expected_pixels = [], []
    files_df = read_input(spark, data_dir, "scene_files").where(
        "file_name = 'MTD_TL.xml' AND file_text IS NOT NULL"
    )
    for product, xml_text in set(
        collect_sorted_rows(files_df, "product_id", "file_text")
    ):
        try:
            grid_elements = [
                node.parentNode
                for node in minidom.parseString(xml_text).getElementsByTagName("Zenith")
            ]
        except ExpatError:
            continue
        grids = {}
        for grid in grid_elements:
            grid_key = tuple(
                int(grid.getAttribute(attr) or -1) for attr in ("bandId", "detectorId")
            )
            steps = [
                int(grid.getElementsByTagName(tag)[0].firstChild.data)
                for tag in ("ROW_STEP", "COL_STEP")
            ]
            values = np.array(
                [
                    row.firstChild.data.split()
                    for row in grid.getElementsByTagName("VALUES")
                ],
                float,
            )
            zenith, azimuth = np.split(np.where(np.isnan(values), None, values), 2)
            node_angles = {
                index: (zenith[index], azimuth[index])
                for index in np.ndindex(zenith.shape)
            }
            expected_nodes += [
                (product, *grid_key, *index, *pair, *steps)
                for index, pair in node_angles.items()
                if pair != (None, None)
            ]
            grids[grid_key] = steps, node_angles
        for y, x in red_pixels.get(product, ()):
            sun_angles, *view_angles = (
                node_angles.get(
                    ((20 * y + 10) // steps[0], (20 * x + 10) // steps[1]), (None, None)
                )
                for _, (steps, node_angles) in sorted(grids.items())
            )
            expected_pixels.append(
                (
                    product,
                    y,
                    x,
                    *sun_angles,
                    *next(
                        (pair for pair in view_angles if None not in pair), (None, None)
                    ),
                )
            )
    assert_same_rows(
        band_queries.parse_sentinel_angle_grids(spark, data_dir), expected_nodes
    )
    assert_same_rows(
        band_queries.sentinel_pixel_angles(spark, data_dir), expected_pixels
    )
