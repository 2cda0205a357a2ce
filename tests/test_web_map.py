"""Check the tile pyramid against a per-pixel reference projection, and its GeoTIFFs against the output table."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import GroupedData

from tests.builders import make_evi_row, collect_sorted_rows, table
from tests.comparison import assert_same_rows
from tests.plain.tiff_files import read_images
from verdance.operators.analysis.composites import latest_mosaic
from verdance.operators.analysis.map_tiles import explode_map_tiles
from verdance.plans.web_map import publish_map_tiles

OLD, NEW = date(2020, 1, 1), date(2021, 1, 1)
WORLD_SIZE_PIXELS = 256 * 2**13

# Tiles around (0, 0), on both sides of the antimeridian, and straddling the Web Mercator latitude limits.
POSITIONS = [
    (23039, 46079),
    (23039, 46080),
    (23040, 46080),
    (9000, 0),
    (9000, 92159),
    (1266, 500),
    (44813, 500),
]


def reference_pyramid(mosaic: dict[tuple[int, int], float]) -> list[tuple]:
    normalized_centres = (np.arange(WORLD_SIZE_PIXELS) + 0.5) / WORLD_SIZE_PIXELS
    source_rows = np.floor(
        (90 - np.degrees(np.arctan(np.sinh(math.pi * (1 - 2 * normalized_centres)))))
        * 4096
    )
    source_cols = np.floor(normalized_centres * 360 * 4096)
    values_by_pixel = defaultdict(list)
    for (source_y, source_x), value in mosaic.items():
        for y in range(*np.searchsorted(source_rows, [source_y, source_y + 1.0])):
            for x in range(*np.searchsorted(source_cols, [source_x, source_x + 1.0])):
                for zoom in range(14):
                    values_by_pixel[zoom, y >> 13 - zoom, x >> 13 - zoom].append(value)
    return [
        (z, y, x, y // 256, x // 256, len(values), sum(values) / len(values))
        for (z, y, x), values in values_by_pixel.items()
    ]


def test_pyramid_matches_reference_and_geotiffs_match_table(spark, tmp_path):
    rng = np.random.default_rng(4)
    rows = []
    mosaic = {}
    for tile_y, tile_x in POSITIONS:
        for product, day in (("S2_z", OLD), ("LC08_a", NEW), ("LC08_b", NEW)):
            cells = rng.choice(
                [*rng.random(3).astype("f4"), np.nan, -9999, 0, 1.5], 256
            ).tolist()
            rows += [make_evi_row(product, day, tile_y, tile_x, cells)] * 2
            valid_pixels = (
                (index, value) for index, value in enumerate(cells) if 0 < value <= 1
            )
            mosaic |= {
                (16 * tile_y + index // 16, 16 * tile_x + index % 16): value
                for index, value in valid_pixels
            }
    excluded_tiles = [
        (3, 3, 0.5),
        (9000, 92160, 0.5),
        (-1, -1, 0.5),
        (20_000, 7, -9999.0),
        (20_000, 70, [0.5] * 255),
    ]
    rows += [make_evi_row("LC08_c", NEW, *tile) for tile in excluded_tiles]
    tiles_df = publish_map_tiles(table(spark, "evi_tiles", rows), str(tmp_path))
    assert_same_rows(explode_map_tiles(tiles_df), reference_pyramid(mosaic))

    tile_rows = collect_sorted_rows(
        tiles_df, "zoom", "tile_x", "tile_y", "spots", "evi"
    )
    assert len(tile_rows) == len(list(tmp_path.rglob("*.tif")))
    for zoom, tile_x, tile_y, pixel_indexes, evi in tile_rows:
        [(tags, image)] = read_images(
            (tmp_path / f"{zoom}/{tile_x}/{tile_y}.tif").read_bytes()
        )
        expected = np.full((256, 256), -9999, "f4")
        half_world_m = 20_037_508.342789244
        expected.flat[pixel_indexes] = evi
        assert (
            pixel_indexes
            and np.array_equal(image, expected)
            and tags[34735][-1] == 3857
        )
        origin = [
            (2 * tile_x / 2**zoom - 1) * half_world_m,
            (1 - 2 * tile_y / 2**zoom) * half_world_m,
        ]
        assert tags[33922][3:5] == pytest.approx(origin, abs=1e-6)


def test_nodata_input_produces_no_tiles(spark, tmp_path):
    tiles_df = publish_map_tiles(
        table(spark, "evi_tiles", [make_evi_row("LC08_a", NEW, 9000, 0, -9999.0)]),
        str(tmp_path),
    )
    assert collect_sorted_rows(tiles_df) == [] and not list(tmp_path.rglob("*.tif"))


def test_latest_mosaic_uses_no_python_udfs(spark, capsys):
    rows = [
        make_evi_row("LC08_a", OLD, 9000, 0, 0.25),
        make_evi_row("LC08_b", NEW, 9000, 0, [0.5, None, np.nan, 2.0] * 64),
    ]
    mosaic_df = latest_mosaic(table(spark, "evi_tiles", rows))
    mosaic_df.explain()
    assert not re.search("Python|InArrow|InPandas", capsys.readouterr().out)
    expected = ([0.5, 0.25, 0.25, 0.25] * 64, [0, 1, 1, 1] * 64, [2, 1, 1, 1] * 64)
    assert collect_sorted_rows(mosaic_df, "cells", "layer", "n_values") == [expected]


def test_arrow_batch_size_is_bounded_regardless_of_tile_count(
    spark, tmp_path, monkeypatch
):
    # The input tiles are far apart, and each contributes about 18 kB to a map tile.
    tiles_df = table(
        spark,
        "evi_tiles",
        [make_evi_row("LC08_a", NEW, 9000, 100 * n, 0.5) for n in range(80)],
    )
    original_map_in_arrow = type(tiles_df).mapInArrow
    original_apply_in_arrow = GroupedData.applyInArrow

    def check_size(batch):
        if batch.nbytes > 40_000:
            raise MemoryError(f"{batch.nbytes} bytes at once")
        return batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_size, batches)), schema
        )

    def checked_apply_in_arrow(grouped, func, schema):
        n_arguments = func.__code__.co_argcount
        return original_apply_in_arrow(
            grouped,
            lambda key, rows: func(*(key, check_size(rows))[-n_arguments:]),
            schema,
        )

    monkeypatch.setattr(type(tiles_df), "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(GroupedData, "applyInArrow", checked_apply_in_arrow)
    assert (
        publish_map_tiles(tiles_df, str(tmp_path)).count()
        == len(list(tmp_path.rglob("*.tif")))
        > 80
    )
