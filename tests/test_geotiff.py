"""Tests for reading band files and writing granules, verified against an independent TIFF reader and writer."""

from __future__ import annotations

import struct
import zlib
from contextlib import contextmanager
from datetime import date
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.builders import (
    L7_PRODUCT,
    L8_PRODUCT,
    make_evi_row,
    make_mtl_row,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.counters import shuffled_rows
from tests.plain.tiff_files import make_geotiff, read_images
from verdance.kernels import tiff
from verdance.plans import band_files, publishing
from verdance.queries import bands as band_queries
from verdance.queries.common_sql import MTL
from verdance.scaling.lookup import BROADCAST_SETTING
from verdance.sensors import L7
from verdance.sources import file_pieces, geotiff, geotiff_writer, storage
from verdance.sources.file_pieces import PART_BYTES_SETTING
from verdance.sources.tables import read_input

FILE_CHUNKS_SCHEMA = "uri string, file_bytes bigint, offset bigint, data binary"


def read_band(data: bytes) -> tuple[tiff.Georeference, np.ndarray]:
    georef, layout = tiff.read_directory(pa.BufferReader(data))
    segments = [
        data[offset : offset + size]
        for offset, size in zip(layout.offsets, layout.sizes)
    ]
    return georef, tiff.decode_lines(segments, layout, georef.height, georef.width)


def make_file_row(product_id: str, band: str, data: bytes | None) -> dict:
    return dict(
        product_id=product_id, file_name=f"{product_id}_{band}.TIF", file_bytes=data
    )


@pytest.fixture(scope="module")
def stored_bands(spark, data_dir) -> dict:
    """Return the tags and pixels of each readable input band file, keyed by product ID and normalized band name."""
    bands = {}
    files_df = read_input(spark, data_dir, "scene_files").where(
        "file_name LIKE '%.TIF'"
    )
    for product_id, file_name, _, data in collect_sorted_rows(files_df):
        band = file_name[len(product_id) + 1 : -4]
        band = L7.legacy_names.get(band, band) if product_id.startswith("LE") else band
        try:
            bands.setdefault(product_id, {})[band] = read_images(data)[0]
        except (TypeError, KeyError, ValueError, struct.error, zlib.error):
            bands.setdefault(product_id, {})
    return bands


@pytest.mark.parametrize(
    ("kind", "order", "tile", "deflate", "predictor"),
    list(product(["u1", "u2"], "<>", [None, 16], [False, True], [1, 2])),
)
def test_all_tiff_layouts_decode_to_same_pixels(kind, order, tile, deflate, predictor):
    values = np.random.default_rng(1).integers(
        0, np.iinfo(kind).max, (21, 37), kind, endpoint=True
    )
    georef, decoded = read_band(make_geotiff(values, order, tile, deflate, predictor))
    assert georef == (37, 21, 32633, 500_000, 5_000_000, 30, 30)
    assert np.array_equal(decoded, values)


def test_truncated_or_corrupted_file_raises_only_corrupt_file_error():
    # Synthetic file, deliberately truncated or corrupted at every byte position.
    data = make_geotiff(np.arange(1, 201, dtype="u2").reshape(10, 20), deflate=True)
    for length in range(len(data)):
        with pytest.raises(tiff.CorruptFileError):
            read_band(data[:length])
    for position, byte in product(range(len(data)), (0, 12, 255)):
        try:
            georef, values = read_band(
                data[:position] + bytes([byte]) + data[position + 1 :]
            )
        except tiff.CorruptFileError:
            continue
        assert values.shape == (georef.height, georef.width)


def test_bigtiff_uses_64_bit_offsets():
    values = np.arange(6, dtype="f4").reshape(2, 3)
    block = tiff.TileEncoder(-9999)(values, 16)
    georef = tiff.Georeference(3, 2, 4326, 10.0, 50.0, 0.5, 0.5)

    def build_header(offset: int) -> bytes:
        tags = {
            **tiff.build_image_tags(3, 2, 16, [offset], [len(block)], True),
            **tiff.build_geo_tags(georef, -9999, {}),
        }
        return tiff.build_file_header([tags], is_big=True)

    data = build_header(len(build_header(2**40))) + block
    assert np.array_equal(read_images(data)[0][1], values)
    assert read_band(data)[0] == georef


def test_corrupt_files_are_quarantined(spark, tmp_path):
    valid_file = make_geotiff(np.array([[0, 9], [250, 0]], "u1"))
    # The error page and the truncated file are synthetic test data.
    corrupt_files = dict(
        B20=valid_file[:-9], B30=b"<Error>busy</Error>", B40=b"", B50=None
    )
    rows = [
        make_file_row(L7_PRODUCT, band, data)
        for band, data in [
            ("B10", valid_file),
            ("B10", valid_file),
            *corrupt_files.items(),
        ]
    ]
    tiles_df = band_files.decode_band_files(
        geotiff.select_band_files(table(spark, "scene_files", rows)), str(tmp_path)
    )
    assert collect_sorted_rows(geotiff.explode_band_pixels(tiles_df)) == [
        (L7_PRODUCT, "B1", 0, 1, 9, 32633, 500_045, 4_999_985),
        (L7_PRODUCT, "B1", 1, 0, 250, 32633, 500_015, 4_999_955),
    ]
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/quarantine"), "band", "reason"
        )
    )
    assert reasons == dict(B2="cut_off", B3="not_tiff", B4="empty", B5="empty")


@pytest.mark.parametrize("source", ["file_bytes binary", "uri string"])
def test_striped_decoding_rejects_file_with_one_corrupt_stripe(
    spark, tmp_path, setting, monkeypatch, source
):
    setting(geotiff.STRIPE_PIXELS_SETTING, 1)
    monkeypatch.setattr(geotiff, "DEFAULT_STRIPE_PIXELS", 1)
    values = np.random.default_rng(3).integers(1, 60_000, (170, 21), "u2")
    files = dict(
        strips=make_geotiff(values, deflate=True),
        tiles=make_geotiff(values, ">", tile=32, predictor=2),
    )
    # Deliberately corrupt the middle of this synthetic file.
    files["bad"] = files["strips"][:4000] + bytes(50) + files["strips"][4050:]
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    rows = [
        (L8_PRODUCT, "l8", name, f"{tmp_path}/{name}" if "uri" in source else data)
        for name, data in files.items()
    ]
    decoded_df = geotiff.read_geotiffs(
        table(spark, f"product_id string, sensor string, band string, {source}", rows)
    )
    assert collect_sorted_rows(decoded_df.where("cells IS NULL"), "band", "reason") == [
        ("bad", "corrupt"),
        ("strips", None),
        ("tiles", None),
    ]
    assert collect_sorted_rows(
        geotiff.explode_band_pixels(geotiff.to_band_tiles(decoded_df)),
        "band",
        "y",
        "x",
        "pixel_value",
    ) == [
        (name, *coords, value)
        for name in ("strips", "tiles")
        for coords, value in np.ndenumerate(values)
    ]


def test_flags_missing_file_and_preserves_large_values_and_pixel_size(spark, tmp_path):
    values = np.array([[2**24 + 1, 2**31 - 1, 2**31]], "u4")
    (tmp_path / "B8").write_bytes(
        make_geotiff(values, place=(32633, 500_000.0, 5_000_000.0, 15))
    )
    rows = [(L7_PRODUCT, "l7", band, f"{tmp_path}/{band}") for band in ("B1", "B8")]
    decoded_df = geotiff.read_geotiffs(
        table(spark, "product_id string, sensor string, band string, uri string", rows)
    )
    assert collect_sorted_rows(decoded_df.where("cells IS NULL"), "band", "reason") == [
        ("B1", "missing"),
        ("B8", None),
    ]
    [(pixel_m, cells)] = collect_sorted_rows(
        geotiff.to_band_tiles(decoded_df), "pixel_m", "cells"
    )
    assert (pixel_m, cells[:3]) == (15, [2**24 + 1, 2**31 - 1, None])


@pytest.mark.parametrize(
    ("part_bytes", "file_bytes", "mishap", "message"),
    [
        (100, 13, None, "12 bytes instead of 13"),
        (4, 13, None, "12 bytes instead of 13"),
        (4, 12, lambda path: path.unlink(), "FileNotFoundError"),
        (
            4,
            12,
            lambda path: path.write_bytes(bytes(8) + b"data"),
            "doesn't hold what was written",
        ),
    ],
)
def test_incomplete_missing_or_corrupt_file_fails_job_and_is_not_committed(
    spark, tmp_path, setting, monkeypatch, part_bytes, file_bytes, mishap, message
):
    setting(PART_BYTES_SETTING, part_bytes)
    original_materialize = file_pieces.materialize_and_measure

    def write_and_inject_fault(df, **metrics):
        result = original_materialize(df, **metrics)
        if mishap:
            mishap(next(tmp_path.iterdir()))
        return result

    monkeypatch.setattr(file_pieces, "materialize_and_measure", write_and_inject_fault)
    chunks = [
        (f"file:{tmp_path}/granule", file_bytes, offset, b"data")
        for offset in (0, 4, 8)
    ]
    with pytest.raises(Exception, match=message):
        file_pieces.write_file_chunks(
            table(spark, FILE_CHUNKS_SCHEMA, chunks), "file:/"
        )
    assert not (tmp_path / "granule").exists()


@pytest.mark.parametrize(("can_join", "largest_write"), [(True, 300), (False, 2500)])
def test_uses_multipart_write_when_filesystem_supports_concat(
    spark, tmp_path, setting, monkeypatch, can_join, largest_write
):
    """Schemeless paths simulate a remote store. Hadoop's RawLocalFileSystem supports concat; LocalFileSystem doesn't."""
    setting(PART_BYTES_SETTING, 300)
    original_open = storage._open
    original_create_file = file_pieces.create_file
    size_log = tmp_path / "sizes"

    def open_raw_filesystem(session, path: str) -> tuple:
        fs, hadoop_path = original_open(session, path)
        return fs.getRawFileSystem(), hadoop_path

    @contextmanager
    def create_file_and_log_size(uri: str):
        with original_create_file(uri) as stream, open(size_log, "a") as log_file:
            yield stream
            print(stream.tell(), file=log_file)

    monkeypatch.setattr(
        storage, "_open", open_raw_filesystem if can_join else original_open
    )
    monkeypatch.setattr(file_pieces, "create_file", create_file_and_log_size)
    contents = {"large": np.random.default_rng(1).bytes(2500), "small": b"tiny"}
    chunks = [
        (f"{tmp_path}/store/{name}", len(data), offset, data[offset : offset + 100])
        for name, data in contents.items()
        for offset in range(0, len(data), 100)
    ]
    file_pieces.write_file_chunks(
        table(spark, FILE_CHUNKS_SCHEMA, chunks), str(tmp_path)
    )
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "store").iterdir()
    } == contents
    assert max(map(int, size_log.read_text().split())) == largest_write


def test_decoded_band_files_match_reference(spark, data_dir, stored_bands):
    expected = [
        (
            product_id,
            band,
            y,
            x,
            int(values[y, x]),
            tags[34735][-1],
            west + 30 * x + 15,
            north - 30 * y - 15,
        )
        for product_id, bands in stored_bands.items()
        for band, (tags, values) in bands.items()
        for west, north in [tags[33922][3:5]]
        for y, x in np.argwhere(values).tolist()
    ]
    assert_same_rows(band_queries.decode_band_files(spark, data_dir), expected)


def test_evi_files_match_reference(spark, data_dir, stored_bands):
    calibration = run_sql(
        data_dir,
        f"WITH {MTL} SELECT * FROM mtl_bands JOIN mtl_scenes USING (product_id)",
    ).to_pandas()
    expected = []
    for product_id, bands in stored_bands.items():
        sensor, band_names = (
            ("l7", ["B1", "B3", "B4"])
            if product_id.startswith("LE")
            else ("l8", ["B2", "B4", "B5"])
        )
        scene_calibration = calibration[calibration.product_id == product_id].set_index(
            "band"
        )
        reason = (
            "bad_band"
            if not bands.keys() >= {*band_names, "MASK"}
            else "no_metadata" if scene_calibration.empty else None
        )
        if reason:
            expected.append((product_id, reason, *[None] * 8))
            continue
        scaled_reflectances = []
        for band, irradiance in zip(band_names, (1997, 1533, 1039)):
            dn = np.where(bands[band][1] > 0, bands[band][1], np.nan)
            mtl = scene_calibration.reindex(band_names).loc[band]
            reflectance = mtl.reflectance_mult * dn + mtl.reflectance_add
            if sensor == "l7" and np.isnan(mtl.reflectance_mult):
                reflectance = (
                    np.pi
                    * (mtl.radiance_mult * dn + mtl.radiance_add)
                    * mtl.earth_sun_distance**2
                    / irradiance
                )
            scaled_reflectances.append(
                np.round(
                    1e4
                    * reflectance
                    / (
                        np.sin(np.radians(mtl.sun_elevation))
                        if mtl.sun_elevation > 0
                        else np.nan
                    )
                )
            )
        (blue, red, nir), (tags, mask) = scaled_reflectances, bands["MASK"]
        with np.errstate(divide="ignore"):
            evi = (2.5 * (nir - red) / (nir + 6 * red - 7.5 * blue + 1e4)).astype("f4")
        valid_evi = evi[np.isfinite(evi) & ~np.isin(mask, (2, 3))].astype(float)
        file_name = f"{sensor}{''.join(product_id.split('_')[2:4])}T000000_EVI.tif"
        georef = (*mask.shape[::-1], tags[34735][-1], *tags[33922][3:5])
        expected.append(
            (
                product_id,
                None,
                file_name,
                *georef,
                len(valid_evi),
                valid_evi.mean() if len(valid_evi) else None,
            )
        )
    assert_same_rows(band_queries.evi_files_from_band_files(spark, data_dir), expected)


def test_evi_file_preserves_grid_and_out_of_range_values(spark, tmp_path):
    shape, night_id, no_mtl_id, missing_bands_id = (3, 530), *(
        L8_PRODUCT[:-2] + suffix for suffix in ("T2", "RT", "XX")
    )
    bands = dict(
        B2=np.full(shape, 500),
        B4=np.full(shape, 1000),
        B5=np.full(shape, 4000),
        MASK=np.ones(shape),
    )
    bands["MASK"][0, :4], bands["B2"][1, 0], bands["B5"][2, 529] = (2, 3, 4, 0), 0, 500
    files = {band: make_geotiff(values.astype("u2")) for band, values in bands.items()}
    rows = [
        make_file_row(product_id, *file)
        for product_id in (L8_PRODUCT, night_id, no_mtl_id)
        for file in files.items()
    ]
    rows += [
        make_file_row(missing_bands_id, "B2", files["B2"]),
        make_mtl_row(L8_PRODUCT),
        make_mtl_row(night_id, SUN_ELEVATION=-3),
        make_mtl_row(missing_bands_id),
    ]
    summary_df = band_files.write_evi_files(
        table(spark, "scene_files", rows), str(tmp_path)
    )
    assert collect_sorted_rows(
        summary_df, "product_id", "reason", "width", "n_values"
    ) == [
        (no_mtl_id, "no_metadata", None, None),
        (L8_PRODUCT, None, 530, 1587),
        (night_id, None, 530, 0),
        (missing_bands_id, "bad_band", None, None),
    ]
    [(tags, values)] = read_images(
        (tmp_path / "evi" / L8_PRODUCT / "l818302920180612T000000_EVI.tif").read_bytes()
    )
    assert (
        tags[33922][3:5] == [500_000, 5_000_000]
        and tags[33550][:2] == [30, 30]
        and values.shape == shape
    )
    assert np.argwhere(np.isnan(values)).tolist() == [[0, 0], [0, 1], [1, 0]]
    assert (values[0, 3], values[2, 529]) == pytest.approx(
        (0.461538, -0.098039), abs=1e-6
    )


@pytest.mark.parametrize("part_bytes", [2**28, 3000])
def test_granule_file_contains_raster_overviews_and_statistics(
    spark, tmp_path, setting, part_bytes
):
    setting(PART_BYTES_SETTING, part_bytes)
    rng = np.random.default_rng(2)
    day = date(2018, 6, 12)
    raster = np.full((35 * 16, 67 * 16), -9999.0)
    rows = []
    for y, x in [(0, 3), (1, 1), (31, 31), (32, 0), (33, 65), (34, 66)]:
        cells = rng.choice(
            [*rng.random(40).astype("f4"), 0, 1, 1.5, -0.2, np.nan, np.inf], 256
        )
        raster[16 * y : 16 * y + 16, 16 * x : 16 * x + 16].flat = np.where(
            (cells > 0) & (cells <= 1), cells, -9999
        )
        rows += [make_evi_row(L8_PRODUCT, day, 1024 + y, 512 + x, cells.tolist())] * 2
    rows += [
        make_evi_row(L8_PRODUCT, day, 0, 0, [0.5] * 255),
        make_evi_row(L7_PRODUCT, day, 0, 0, None),
    ]
    publishing.geoprocess_granules(table(spark, "evi_tiles", rows), str(tmp_path))

    [path] = [path for path in (tmp_path / "granules").rglob("*") if path.is_file()]
    assert path.name == "l818302920180612T000000_EVI_wgs84_masked_tiled.tif"
    (tags, full_resolution), *overviews = read_images(path.read_bytes())
    assert np.array_equal(full_resolution, raster)
    assert tags[322] == tags[323] == [512] and tags[34735][-4:] == [2048, 0, 1, 4326]
    assert bytes(tags[42113]) == b"-9999\0"
    assert tags[33922][3:5] == [-178, 86] and tags[33550][:2] == [1 / 4096] * 2
    mean = bytes(tags[42112]).split(b'"STATISTICS_MEAN" sample="0">')[1].split(b"<")[0]
    assert float(mean) == pytest.approx(raster[raster > 0].mean())
    for factor, (level_tags, level) in zip((2, 4, 8, 16, 32), overviews, strict=True):
        sample_indices = [
            np.minimum(np.arange(0, length, factor) + factor // 2, length - 1)
            for length in raster.shape
        ]
        assert level_tags[254] == [1] and np.array_equal(
            level, raster[np.ix_(*sample_indices)]
        )
    assert [
        len(level_tags[324]) for level_tags, _ in [(tags, full_resolution), *overviews]
    ] == [6, 2, 1, 1, 1, 1]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/unusable")) == [
        (L7_PRODUCT,)
    ]


def test_whole_file_and_blockwise_writes_produce_identical_granules(
    spark, tmp_path, setting, monkeypatch
):
    setting(PART_BYTES_SETTING, 3000)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    rng = np.random.default_rng(3)
    day = date(2018, 6, 12)
    sparse_id, large_id, blank_id = (
        L8_PRODUCT[:-2] + suffix for suffix in ("T2", "RT", "XX")
    )
    positions = {
        L8_PRODUCT: [(5, 5), (5, 6)],
        sparse_id: [(0, 3), (31, 0), (17, 31)],
        large_id: [(7, 0), (7, 32)],
    }
    rows = [
        make_evi_row(product_id, day, *coords, (rng.random(256) * 1.2).tolist())
        for product_id in positions
        for coords in positions[product_id]
    ]
    rows += [
        *rows[:3],
        make_evi_row(L8_PRODUCT, day, 5, 5, [None, 0.9] * 128),
        make_evi_row(blank_id, day, 1, 1, [None] * 256),
    ]
    rows += [(None, *rows[0][1:]), make_evi_row(L7_PRODUCT, day, 0, 0, None)]

    def write_and_read_back(subdir: str, tile_rows: list) -> tuple:
        summary_df = publishing.geoprocess_granules(
            table(spark, "evi_tiles", tile_rows), f"{tmp_path}/{subdir}"
        )
        files = {
            path.parent.name: path.read_bytes()
            for path in tmp_path.glob(f"{subdir}/granules/*/*")
        }
        return (
            set(summary_df.collect()),
            files,
            set(spark.read.parquet(f"{tmp_path}/{subdir}/unusable").collect()),
        )

    assert write_and_read_back("none", []) == (set(), {}, set())
    summary_rows, files, unusable_rows = write_and_read_back("whole", rows)
    assert files.keys() == {*positions, blank_id} and unusable_rows == {
        (None,),
        (L7_PRODUCT,),
    }
    monkeypatch.setattr(geotiff_writer, "_write_whole", geotiff_writer._write_by_block)
    assert write_and_read_back("by_block", rows) == (summary_rows, files, unusable_rows)


@pytest.mark.parametrize("broadcast_bytes", [2**26, 0])
def test_small_granules_are_shuffled_only_as_tiles(
    spark, tmp_path, setting, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    product_ids = [f"{L8_PRODUCT[:-2]}{i:02d}" for i in range(20)]
    day = date(2018, 6, 12)
    tiles_df = table(
        spark,
        "evi_tiles",
        [
            make_evi_row(product_id, day, 0, x, [0.5] * 256)
            for product_id in product_ids
            for x in range(10)
        ],
    )
    extent_schema = "product_id string, top int, left int, height int, width int"
    extents_df = table(
        spark,
        extent_schema,
        [(product_id, 0, 0, 16, 160) for product_id in product_ids],
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        publishing.write_granules(tiles_df, extents_df, str(tmp_path))
    assert sorted(shuffle_row_counts) == [20, 200]
