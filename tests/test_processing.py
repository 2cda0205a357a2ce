"""End-to-end tests from raw bands to published granules, including interrupted runs and reruns."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tests.builders import (
    L8_PRODUCT,
    PLANTED_CLOUD,
    PLANTED_SHADOW,
    RUN_DAY,
    S2_PRODUCT,
    make_band_rows,
    make_evi_row,
    make_mtl_row,
    make_synthetic_scene,
    collect_sorted_rows,
    scene_file_paths,
    table,
    make_tile_xml,
)
from tests.comparison import run_sql
from tests.plain import rasters
from tests.plain.tiff_files import make_geotiff, read_images
from verdance.grids import SHADOW
from verdance.operators.acquisition.catalogue import published_scenes
from verdance.operators.imagery import blocks
from verdance.operators.imagery.bands import layers_for_roles, stack_tiles
from verdance.operators.imagery.warp import TARGET_PIXEL_COLUMNS, target_pixels
from verdance.operators.masking.class_mask import (
    BUFFERED_MASK_SETTINGS,
    MaskSettings,
    classify,
)
from verdance.operators.masking.cloud_detection import spectral_stack
from verdance.operators.masking.shadows import ShadowSettings
from verdance.plans import processing, publishing
from verdance.queries import bands as band_queries
from verdance.queries import clouds as cloud_queries
from verdance.queries.clouds_sql import SCENE_SCREENING, SCENES_UNDER_SUPPLIED_MASKS
from verdance.queries.common_sql import PIXEL_VALUES
from verdance.scaling.staging import materialize
from verdance.sensors import L8, SENTINEL
from verdance.sources import geotiff
from verdance.sources.tables import read_input

GRANULE_FILE_NAME = "l818302920180612T000000_EVI_wgs84_masked_tiled.tif"
EXPECTED_VEGETATION_EVI = pytest.approx(2.5 * 2900 / 11_100, abs=1e-3)
TWIN, NO_BAND, NO_MTL, NIGHT = (
    L8_PRODUCT[:-2] + suffix for suffix in ("T2", "X1", "X2", "X3")
)


@pytest.fixture
def scenes(spark):
    product_ids = (L8_PRODUCT, TWIN, NO_BAND, NO_MTL, NIGHT)
    tiles = [
        row
        for product_id in product_ids
        for band, values in make_synthetic_scene().items()
        for row in make_band_rows(product_id, band, values)
    ]
    tiles = [
        (
            dict(row, cells=None)
            if (row["product_id"], row["band"]) == (NO_BAND, "B1")
            else row
        )
        for row in tiles
    ]
    files = [
        make_mtl_row(L8_PRODUCT),
        make_mtl_row(TWIN),
        make_mtl_row(NO_BAND),
        make_mtl_row(NIGHT, SUN_ELEVATION=-10),
    ]
    return table(spark, "band_tiles", tiles + tiles[:40]), table(
        spark, "scene_files", files
    )


def test_interrupted_run_resumes_without_data_loss_or_duplicates(
    spark, scenes, tmp_path, monkeypatch
):
    def run_pipeline():
        return collect_sorted_rows(
            processing.process_scenes(
                *scenes, "l8", RUN_DAY, str(tmp_path), f"{tmp_path}/catalogue"
            )
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(processing, "add_to_catalogue", raise_interrupted)
        run_pipeline()
    assert (
        len(list(tmp_path.rglob("*.tif"))) == 2
        and not (tmp_path / "catalogue").exists()
    )

    outcomes = run_pipeline()
    expected_success = (
        None,
        f"202203/{GRANULE_FILE_NAME}",
        5800,
        PLANTED_CLOUD + PLANTED_SHADOW,
        EXPECTED_VEGETATION_EVI,
    )
    assert outcomes == [
        (L8_PRODUCT, *expected_success),
        (TWIN, *expected_success),
        (NO_BAND, "missing_band", None, None, None, None),
        (NO_MTL, "no_metadata", None, None, None, None),
        (NIGHT, "no_pixels", None, None, None, None),
    ]
    mtime_by_path = {
        path: path.stat().st_mtime_ns
        for path in (tmp_path / "granules").rglob("*")
        if path.is_file()
    }
    assert set(mtime_by_path) == {
        tmp_path / "granules" / "202203" / product_id / GRANULE_FILE_NAME
        for product_id in (L8_PRODUCT, TWIN)
    }
    (tags, raster), *overviews = read_images(next(iter(mtime_by_path)).read_bytes())
    assert len(overviews) == 5 and raster[raster > 0].mean() == pytest.approx(
        outcomes[0][-1]
    )
    assert tags[33922][3:5] == pytest.approx([15, 45.153], abs=0.005)

    assert run_pipeline() == outcomes
    assert {path: path.stat().st_mtime_ns for path in mtime_by_path} == mtime_by_path
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/catalogue")) == [
        (f"/srv/maps/evi/202203/{GRANULE_FILE_NAME}", date(2018, 6, 12), f"file:{path}")
        for path in sorted(mtime_by_path)
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/finished"), "uri") == [
        (f"file:{path}",) for path in sorted(mtime_by_path)
    ]
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine")
    assert collect_sorted_rows(quarantine_df, "product_id", "reason") == [
        row[:2] for row in outcomes[2:]
    ]


def test_processes_synthetic_sentinel_scene_with_three_resolutions(spark, tmp_path):
    scene = make_synthetic_scene(width=102)
    corrupt_product = S2_PRODUCT[:-1] + "4"
    tiles = []
    values_by_band = {
        SENTINEL.roles[role]: scene[L8.roles[role]] for role in SENTINEL.roles
    }
    for band in SENTINEL.required_bands:
        values = values_by_band.get(band, scene["B1"])
        resolution_m = 20
        if band in ("B02", "B03", "B04", "B08"):
            values = np.kron(values, [[0, 0], [0, 1]])
            resolution_m = 10
        elif band in ("B01", "B09", "B10"):
            values, resolution_m = values[::3, ::3], 60
        tiles += make_band_rows(
            S2_PRODUCT, band, values, resolution_m
        ) + make_band_rows(corrupt_product, band, values[:1, :1], resolution_m)
    # At these sun angles a cloud at 400 m casts its shadow 800 m west, matching the synthetic 40-pixel offset.
    xml = make_tile_xml(("Sun_Angles_Grid", "", 5000, ["63.435"], ["90"]))
    files = [
        (S2_PRODUCT, "MTD_TL.xml", xml, None),
        (corrupt_product, "MTD_TL.xml", xml[:-1], None),
    ]
    inputs = table(spark, "band_tiles", tiles), table(spark, "scene_files", files)
    outcomes = processing.process_scenes(
        *inputs, "sentinel", RUN_DAY, str(tmp_path), f"{tmp_path}/catalogue"
    )
    granule_path = "202203/s2T34TFR20180612T000000_EVI_wgs84_masked_tiled.tif"
    assert collect_sorted_rows(outcomes) == [
        (
            S2_PRODUCT,
            None,
            granule_path,
            58 * 102,
            PLANTED_CLOUD + PLANTED_SHADOW,
            EXPECTED_VEGETATION_EVI,
        ),
        (corrupt_product, "no_metadata", None, None, None, None),
    ]


def make_synthetic_tiles(product_id: str = L8_PRODUCT, **georeference) -> list[dict]:
    return [
        row
        for band, values in make_synthetic_scene().items()
        for row in make_band_rows(product_id, band, values, **georeference)
    ]


def process(
    spark, output_dir, tiles: list[dict], files: list[dict], **options
) -> list[tuple]:
    inputs = table(spark, "band_tiles", tiles), table(spark, "scene_files", files)
    outcomes = processing.process_scenes(
        *inputs, "l8", RUN_DAY, str(output_dir), f"{output_dir}/catalogue", **options
    )
    return collect_sorted_rows(outcomes, "product_id", "reason", "n_masked")


def test_missing_sun_position_is_derived_from_scene_time_or_reported(spark, tmp_path):
    # At this time the sun is due east of the synthetic scene.
    mtl_with_time = make_mtl_row(
        L8_PRODUCT, SUN_AZIMUTH="N/A", SCENE_CENTER_TIME="06:40:30Z"
    )
    mtl_without_time = make_mtl_row(TWIN, SUN_AZIMUTH=None, SCENE_CENTER_TIME=None)
    assert process(
        spark,
        tmp_path,
        make_synthetic_tiles() + make_synthetic_tiles(TWIN),
        [mtl_with_time, mtl_without_time],
    ) == [
        (L8_PRODUCT, None, PLANTED_CLOUD + PLANTED_SHADOW),
        (TWIN, None, PLANTED_CLOUD),
    ]
    report = spark.read.parquet(f"{tmp_path}/metadata_report")
    assert collect_sorted_rows(report) == [
        (RUN_DAY, L8_PRODUCT, "sun_from_time"),
        (RUN_DAY, TWIN, "no_sun_position"),
    ]


def test_mask_buffers_cross_block_boundaries_with_one_tile_shuffle(
    spark, tmp_path, setting, monkeypatch
):
    setting(blocks.BLOCK_TILES_CONF, 1)
    shuffled_columns = []
    original_addressed = blocks.addressed
    monkeypatch.setattr(
        blocks,
        "addressed",
        lambda df, *corners: shuffled_columns.append(df.columns)
        or original_addressed(df, *corners),
    )
    y, x = np.indices((58, 100))
    cloud = [
        (row, column)
        for row in range(10, 24)
        for column in range(70, 86)
        if row % 13 != 10 or column % 15 != 10
    ]
    shadow = [(row, column) for row in range(10, 24) for column in range(30, 46)]
    buffer_masks = [
        np.hypot(y - row, x - column) <= radius
        for pixels, radius in ((cloud, 5), (shadow, 10))
        for row, column in pixels
    ]
    outcomes = process(
        spark,
        tmp_path,
        make_synthetic_tiles(),
        [make_mtl_row(L8_PRODUCT)],
        settings=BUFFERED_MASK_SETTINGS,
    )
    assert outcomes == [(L8_PRODUCT, None, np.any(buffer_masks, axis=0).sum())]
    assert sum("tile_y" in columns for columns in shuffled_columns) == 1


def test_mask_settings_are_applied_and_validated(spark, tmp_path):
    settings = MaskSettings(shadows=ShadowSettings(min_depth=5000))
    outcomes = process(
        spark,
        tmp_path,
        make_synthetic_tiles(),
        [make_mtl_row(L8_PRODUCT)],
        settings=settings,
    )
    assert outcomes == [(L8_PRODUCT, None, PLANTED_CLOUD)]
    with pytest.raises(ValueError, match="negative"):
        MaskSettings(cloud_buffer_m=-1)


def test_antimeridian_scene_uses_local_sun_angles_and_writes_one_narrow_file(
    spark, tmp_path
):
    tiles = make_synthetic_tiles(
        epsg=32660, origin=(734_300.0, 5_000_000.0)
    ) + make_synthetic_tiles(NIGHT)
    # The metadata elevations are deliberately wrong: the sun is 30 degrees high at the first scene time
    # and far below the horizon at the second.
    daytime_mtl = make_mtl_row(
        L8_PRODUCT, SUN_ELEVATION=-5, SCENE_CENTER_TIME="19:19:36Z"
    )
    files = [daytime_mtl, make_mtl_row(NIGHT, SCENE_CENTER_TIME="23:00:00Z")]
    outcomes = process(spark, tmp_path, tiles, files, local_sun=True)
    assert [row[:2] for row in outcomes] == [(L8_PRODUCT, None), (NIGHT, "no_pixels")]
    (_, raster), *_ = read_images(
        (tmp_path / "granules" / "202203" / L8_PRODUCT / GRANULE_FILE_NAME).read_bytes()
    )
    assert raster.shape[1] < 250

    stack = spectral_stack(
        table(spark, "band_tiles", tiles),
        table(spark, "scene_files", files),
        local_sun=True,
    )
    published = processing.read_published_pixels(stack, str(tmp_path)).toPandas()
    assert (published.x.min(), published.x.max()) == (
        0,
        360 * 4096 - 1,
    ) and not published.duplicated(["y", "x"]).any()
    assert (
        sorted(published.evi.dropna()) == sorted(raster[raster > 0])
        and published.evi.isna().any()
    )
    assert published.evi.median() == EXPECTED_VEGETATION_EVI


def test_every_landed_scene_gets_an_outcome_and_is_decoded_only_once(
    spark, tmp_path, monkeypatch
):
    valid_files = {
        f"{L8_PRODUCT}_{band}.TIF": make_geotiff(values)
        for band, values in make_synthetic_scene().items()
    }
    valid_files[f"{L8_PRODUCT}_MTL.txt"] = make_mtl_row(L8_PRODUCT)[
        "file_text"
    ].encode()
    # The error pages and undecodable bands are synthetic test data.
    files_by_folder = {
        f"l8/{L8_PRODUCT}": valid_files,
        f"l8/{TWIN}": dict.fromkeys(
            scene_file_paths("l8", TWIN), b"<Error>busy</Error>"
        ),
        f"l8/{NO_BAND}": {f"{NO_BAND}_MTL.txt": b""},
        f"sentinel/{S2_PRODUCT}.SAFE": dict.fromkeys(
            scene_file_paths("sentinel", S2_PRODUCT), b"\0\0\0\x0cjP  "
        ),
    }
    for folder, files in files_by_folder.items():
        for name, data in files.items():
            (path := tmp_path / "landing" / folder / name).parent.mkdir(
                parents=True, exist_ok=True
            )
            path.write_bytes(data)
    read_calls = []
    original_read = geotiff.read_geotiffs
    monkeypatch.setattr(
        geotiff,
        "read_geotiffs",
        lambda files: read_calls.append(files) or original_read(files),
    )

    def run_pipeline(*sensors: str) -> list[tuple]:
        run_args = (RUN_DAY, f"{tmp_path}/out", f"{tmp_path}/catalogue")
        outcomes = processing.process_landed_scenes(
            spark, f"{tmp_path}/landing", sensors, *run_args
        )
        return collect_sorted_rows(outcomes, "product_id", "reason")

    outcomes = run_pipeline("l8", "sentinel")
    assert outcomes == [
        (L8_PRODUCT, None),
        *((product_id, "missing_band") for product_id in (TWIN, NO_BAND, S2_PRODUCT)),
    ]
    assert run_pipeline("l8") == outcomes[:3] and set(
        collect_sorted_rows(read_calls[1], "product_id")
    ) == {(TWIN,)}
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/quarantine"), "product_id", "reason"
        )
        == outcomes[1:]
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/out/damaged_files"), "reason"
        )
        == [("not_tiff",)] * 23
    )


def test_rejects_unknown_sensor(scenes, tmp_path):
    with pytest.raises(ValueError, match="unknown sensor"):
        processing.process_scenes(
            *scenes, "l9", RUN_DAY, str(tmp_path), f"{tmp_path}/catalogue"
        )


@pytest.mark.parametrize(
    "query",
    [cloud_queries.process_landsat_scenes, cloud_queries.process_sentinel_scenes],
)
def test_detected_masks_agree_with_supplied_masks(spark, data_dir, query):
    supplied = run_sql(data_dir, SCENES_UNDER_SUPPLIED_MASKS).to_pandas()
    outcomes = query(spark, data_dir).toPandas().merge(supplied, how="left")
    assert (
        outcomes.product_id.is_unique
        and outcomes[outcomes.reason == "no_pixels"].complete.isna().all()
    )
    expected_reasons = dict(collect_sorted_rows(run_sql(data_dir, SCENE_SCREENING)))
    assert [
        None if reason == "no_pixels" else reason for reason in outcomes.reason
    ] == [expected_reasons[product_id] for product_id in outcomes.product_id]
    succeeded = outcomes[outcomes.reason.isna()]
    assert np.array_equal(succeeded.n_pixels, succeeded.complete)
    comparable = succeeded[succeeded.labelled > 0]
    assert 0.7 < comparable.n_masked.sum() / comparable.obscured.sum() < 1.3
    comparable = comparable[comparable.usable >= 100]
    assert ((comparable.mean_evi - comparable["mean"]).abs() <= 0.1).mean() >= 0.85


def is_near_class_core(
    pixels: pd.DataFrame, mask: dict, pixel_class: int, radius: float
) -> np.ndarray:
    """Flag rows whose source pixel is within ``radius`` of one whose 3x3 neighbourhood is mostly ``pixel_class``."""
    coords = pixels[["source_y", "source_x"]].to_numpy()
    is_near = np.zeros(len(coords), bool)
    for coord in set(map(tuple, coords.tolist())):
        if (
            sum(
                mask.get(neighbour) == pixel_class
                for neighbour in [coord, *rasters.neighbour_pixels(*coord)]
            )
            >= 5
        ):
            is_near |= np.hypot(*(coords - coord).T) <= radius
    return is_near


def test_buffered_granules_use_local_sun_evi_and_mask_clouds_and_shadows(
    spark, data_dir
):
    red_stack = stack_tiles(
        read_input(spark, data_dir, "band_tiles"), layers_for_roles("red")
    )
    published = cloud_queries.publish_buffered_granules(spark, data_dir).toPandas()
    pixels = published.merge(
        target_pixels(red_stack).select(*TARGET_PIXEL_COLUMNS).toPandas(),
        validate="1:1",
    )
    assert len(pixels) == len(published) and published.evi.dropna().between(0, 1).all()

    landsat = band_queries.toa_reflectance_by_local_sun(spark, data_dir)
    key_columns = ("product_id", "y", "x")
    bands = (
        band_queries.stack_sentinel_bands(spark, data_dir)
        .select(*key_columns, "b02", "b04", "b08")
        .union(
            landsat.where("product_id LIKE 'LE%'").select(
                *key_columns, "b1", "b3", "b4"
            )
        )
        .union(
            landsat.where("product_id LIKE 'LC%'").select(
                *key_columns, "b2", "b4", "b5"
            )
        )
    )
    joined = pixels.dropna().merge(
        bands.toDF(
            "product_id", "source_y", "source_x", "blue", "red", "nir"
        ).toPandas()
    )
    errors = (
        joined.evi
        - joined.eval("2.5 * (nir - red) / (nir + 6 * red - 7.5 * blue + 10000)")
    ).abs()
    assert (
        len(joined) > 0.9 * published.evi.count()
        and errors.max() < 0.002
        and errors.median() < 1e-6
    )

    masks = rasters.group_by_product(
        collect_sorted_rows(
            run_sql(
                data_dir,
                f"WITH {PIXEL_VALUES} SELECT product_id, y, x, class FROM classes",
            )
        )
    )
    zones = []
    for product_id, scene_pixels in pixels[pixels.product_id.isin(masks)].groupby(
        "product_id"
    ):
        pixel_m = 20 if product_id.startswith("S2") else 30
        in_buffer = [
            is_near_class_core(scene_pixels, masks[product_id], *class_and_radius)
            for class_and_radius in ((2, 150 / pixel_m), (3, 300 / pixel_m))
        ]
        zones.append(
            scene_pixels.assign(
                zone=np.select(in_buffer, ["cloud", "shadow"], "clear"),
                is_null=scene_pixels.evi.isna(),
            )
        )
    masked_fraction = pd.concat(zones).groupby("zone").is_null.mean()
    assert (
        masked_fraction["cloud"] >= 0.95
        and masked_fraction["shadow"] >= 0.25
        and masked_fraction["clear"] <= 0.3
    )


def test_band_files_are_processed_like_tiles(spark, data_dir):
    outcomes = (
        cloud_queries.process_band_files(spark, data_dir)
        .toPandas()
        .set_index("product_id")
    )
    pixels = band_queries.decode_band_files(spark, data_dir).toPandas()
    decoded = geotiff.read_geotiffs(
        geotiff.select_band_files(read_input(spark, data_dir, "scene_files"))
    )
    file_statuses = decoded.where("cells IS NULL").toPandas()
    n_bands = (
        file_statuses.band.where(
            file_statuses.reason.isna() & (file_statuses.band != "MASK")
        )
        .groupby(file_statuses.product_id)
        .nunique()
    )
    has_all_bands = n_bands == [
        8 if product_id.startswith("LE") else 10 for product_id in n_bands.index
    ]
    assert (outcomes.reason != "missing_band").to_dict() == has_all_bands.to_dict()
    masks = pixels[
        (pixels.band == "MASK")
        & pixels.product_id.isin(outcomes.index[outcomes.reason.isna()])
    ]
    assert outcomes.n_masked[masks.product_id.unique()].sum() == pytest.approx(
        masks.pixel_value.isin((2, 3)).sum(), rel=0.4
    )


def test_dark_pixels_near_sunward_edge_are_shadow_regardless_of_block_size(
    spark, setting, capsys
):
    """The sun is in the east, where the image has a slanted edge. The synthetic cloud's shadow offset is 40 pixels."""
    scene = make_synthetic_scene(height=100, width=140)
    for values in scene.values():
        values[60:66, 92:98] = values[70:76, 40:46] = values[12, 32]
        values[80:86, 100:106] = values[46, 12]
        for y in range(100):
            values[y, 140 - y // 4 :] = 0
    rows = [
        row
        for band, values in scene.items()
        for row in make_band_rows(L8_PRODUCT, band, values)
    ]
    files = table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)])
    stack = materialize(spectral_stack(table(spark, "band_tiles", rows), files, [L8]))

    def count_shadow_pixels(block_tiles: int, outside_clouds: bool) -> int:
        setting(blocks.BLOCK_TILES_CONF, block_tiles)
        settings = MaskSettings(shadows=ShadowSettings(outside_clouds=outside_clouds))
        classes = classify(stack, files, [L8], settings).classes
        classes.explain("formatted")
        exchanges = re.findall(
            r"^\(\d+\) Exchange\nInput.*", capsys.readouterr().out, re.MULTILINE
        )
        assert len(exchanges) == 1 and "surface" not in exchanges[0]
        return sum(mask.count(SHADOW) for mask in classes.toArrow()["mask"].to_pylist())

    assert (
        count_shadow_pixels(16, True)
        == count_shadow_pixels(1, True)
        == PLANTED_SHADOW + 36
    )
    assert count_shadow_pixels(16, False) == PLANTED_SHADOW


def test_mask_comparison_shows_agreement_on_clear_cloud_and_shadow(spark, data_root):
    report = cloud_queries.compare_class_masks(
        spark, str(data_root / "sf0.1")
    ).toPandas()
    assert report.groupby(
        ["sensor", "supplied_class"]
    ).share.sum().to_numpy() == pytest.approx(1)
    matches = report[
        (report.supplied_class == report.detected_class)
        & report.supplied_class.isin(("clear", "cloud"))
    ]
    assert len(matches) == 6 and matches.share.min() > 0.85
    detected_shadows = report[report.detected_class == "shadow"].set_index("sensor")
    true_positives = detected_shadows[detected_shadows.supplied_class == "shadow"]
    assert (
        true_positives.share.min() > 0.6
        and (
            true_positives.n_pixels / detected_shadows.groupby("sensor").n_pixels.sum()
        ).min()
        > 0.9
    )


def test_publishing_is_idempotent(spark, tmp_path):
    day = date(2018, 6, 12)
    catalogue_dir = f"{tmp_path}/catalogue"
    existing_rows = [
        ("/srv/maps/evi/201806/s2T34TFR20180612T000000.tif", day),
        (None, day),
        (None, None),
    ]
    publishing.add_to_catalogue(
        table(spark, "published_granules", existing_rows * 2), catalogue_dir
    )
    cells = [0.5, 1.5, float("nan"), -9999.0] * 64
    rows = [
        make_evi_row(product_id, day, 1, 1, cells)
        for product_id in (L8_PRODUCT, L8_PRODUCT, TWIN, S2_PRODUCT)
    ]
    tiles = table(
        spark, "evi_tiles", [*rows, make_evi_row(NIGHT, day, 1, 1, cells[1:])]
    )

    outcomes = publishing.publish_granules(
        tiles, RUN_DAY, f"{tmp_path}/tiles", catalogue_dir
    )
    publishing.publish_granules(tiles, RUN_DAY, f"{tmp_path}/tiles", catalogue_dir)

    assert collect_sorted_rows(outcomes, "product_id", "n_tiles", "status") == [
        (L8_PRODUCT, 1, "added"),
        (TWIN, 1, "added"),
        (NIGHT, 0, "failed"),
        (S2_PRODUCT, 1, "republished"),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/tiles"),
        "product_id",
        "processing_month",
        "cells",
    ) == [
        (product_id, 202203, [0.5, None, None, None] * 64)
        for product_id in (L8_PRODUCT, TWIN, S2_PRODUCT)
    ]
    catalogue = spark.read.parquet(catalogue_dir)
    assert catalogue.count() == catalogue.distinct().count() == len(existing_rows) + 2
    assert collect_sorted_rows(published_scenes(catalogue)) == [
        ("l818302920180612",),
        ("s2T34TFR20180612",),
    ]
