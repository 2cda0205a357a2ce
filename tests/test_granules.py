"""Tests for blocks, composites, summaries and field time series on small synthetic tiles, and for approximation error."""

from __future__ import annotations

import re
from datetime import date, timedelta

import numpy as np
import pytest

from tests.builders import (
    L7_PRODUCT,
    L8_PRODUCT,
    make_evi_row,
    make_fields_df,
    collect_sorted_rows,
    table,
)
from tests.comparison import assert_same_rows, run_sql
from tests.plain.geometry import box_wkt
from verdance.grids import OVERVIEW_FACTORS
from verdance.operators.analysis import (
    composites,
    field_series,
    granules,
    monitoring,
    zonal,
)
from verdance.operators.imagery.blocks import BLOCK_TILES_CONF
from verdance.operators.spatial.shapes import live_fields
from verdance.queries import granules as granule_queries
from verdance.queries.common_sql import EVI_PIXELS
from verdance.queries.granules_sql import EXACT_OBSERVED_PIXELS
from verdance.scaling.lookup import GROUP_ROWS_SETTING
from verdance.sources.tables import read_input, overwrite_partitions

DAY = date(2021, 6, 7)
EQUATOR = 90 * 256
GREENWICH = 180 * 256
PIXEL = 1 / 4096


def make_valid_tiles(spark, *rows: tuple):
    return granules.distinct_complete_tiles(table(spark, "evi_tiles", rows))


def test_blocks_unpack_to_exactly_the_valid_pixels(spark, data_dir):
    tiles_df = granules.distinct_complete_tiles(
        read_input(spark, data_dir, "evi_tiles")
    )
    extents_df = granules.granule_extents(tiles_df)
    unpacked_df = granules.unpack_blocks(
        granules.retile(granules.mask_invalid_values(tiles_df), extents_df), extents_df
    )
    expected = run_sql(
        data_dir,
        f"WITH {EVI_PIXELS} SELECT product_id, y, x, element AS evi FROM valid_pixels",
    )
    assert_same_rows(unpacked_df, expected)


def test_edge_blocks_and_overviews_of_unaligned_raster(spark):
    tiles_df = make_valid_tiles(
        spark,
        *(
            make_evi_row(L8_PRODUCT, DAY, y, x, 0.5)
            for y in (0, 32)
            for x in (0, 32, 64)
        ),
    )
    extents_df = table(
        spark,
        "product_id string, top int, left int, height int, width int",
        [(L8_PRODUCT, 0, 0, 515, 1030)],
    )
    blocks_df = granules.retile(tiles_df, extents_df)
    assert collect_sorted_rows(blocks_df, "block_y", "block_x", "h", "w", "cells")[
        -1
    ] == (1, 2, 3, 6, [0.5] * 18)
    widths_df = (
        granules.build_pyramid(blocks_df, OVERVIEW_FACTORS)
        .where("block_y = 0")
        .groupBy("factor")
        .sum("w")
    )
    assert collect_sorted_rows(widths_df) == list(
        zip(OVERVIEW_FACTORS, (515, 258, 129, 65, 33))
    )


def test_fill_gaps_crosses_block_boundaries_but_not_clouds(spark, setting):
    setting(BLOCK_TILES_CONF, 1)
    left_cells = [float("nan")] * 256
    right_cells = [float("nan")] * 256
    left_cells[15], left_cells[31], right_cells[:5] = 0.25, 0.75, [-9999.0] * 5
    filled_df = granules.fill_gaps(
        make_valid_tiles(
            spark,
            make_evi_row(L7_PRODUCT, DAY, 0, 0, left_cells),
            make_evi_row(L7_PRODUCT, DAY, 0, 1, right_cells),
        )
    )
    assert collect_sorted_rows(filled_df, "x", "filled_in", "evi") == [
        (16, 1, 0.5),
        (17, 2, 0.5),
        (18, 3, 0.5),
        (19, None, None),
        (20, None, None),
    ]


def test_pixel_trend_requires_ten_distinct_dates(spark):
    def make_cells(n: int) -> list[float]:
        return [
            0.5 + n / 64 if i == 63 or (i == 255 and n) else -9999.0 for i in range(256)
        ]

    rows = [
        make_evi_row(f"LC08_{n}_{suffix}", DAY + timedelta(n), 0, 0, make_cells(n))
        for n in range(10)
        for suffix in "ab"
    ]
    trends_df = composites.pixel_trends(make_valid_tiles(spark, *rows))
    assert collect_sorted_rows(trends_df, "y", "x", "n_values", "slope_per_year") == [
        (3, 15, 20, pytest.approx(365.25 / 64))
    ]


def test_sensor_regression_is_null_for_constant_values(spark):
    rows = [
        make_evi_row("LE07", DAY, 0, 0, 0.25),
        make_evi_row("S2A", DAY + timedelta(3), 0, 0, 0.5),
    ]
    rows += [make_evi_row(f"LC08_{n}", DAY + timedelta(n), 0, 0, 0.75) for n in (-1, 1)]
    assert collect_sorted_rows(
        monitoring.harmonize_sensors(make_valid_tiles(spark, *rows))
    ) == [("l7", 512, None, None, 0.5, None)]


def test_zonal_statistics_include_boundary_pixel_centres_and_exclude_holes(spark):
    outer_wkt = box_wkt(0.5 * PIXEL, -4.5 * PIXEL, 20.5 * PIXEL, -0.5 * PIXEL)
    hole_wkt = box_wkt(PIXEL, -2.5 * PIXEL, 3 * PIXEL, -PIXEL)
    polygon_wkt = f"{outer_wkt[:-1]},{hole_wkt[8:]}"
    tiles_df = make_valid_tiles(
        spark,
        *(
            make_evi_row(L8_PRODUCT, DAY, EQUATOR, GREENWICH + n, v)
            for n, v in enumerate((0.5, 2.0))
        ),
    )
    field_boxes = zonal.store_field_boxes(
        live_fields(
            make_fields_df(spark, {1: polygon_wkt, 2: box_wkt(-30, -30, 30, 30)})
        )
    )
    stats_df = zonal.field_statistics(zonal.join_tiles_to_fields(tiles_df, field_boxes))
    assert collect_sorted_rows(
        stats_df, "field_id", "n_pixels", "n_valid", "median_evi"
    ) == [(1, 103, 78, 0.5), (2, 512, 256, 0.5)]
    countries_df = table(
        spark,
        "countries",
        [("XA", "EU", polygon_wkt), ("XA", "AF", polygon_wkt), (None, "EU", outer_wkt)],
    )
    assert collect_sorted_rows(
        zonal.country_monthly_statistics(tiles_df, countries_df)
    ) == [("XA", "202106", 1, 103, 78, 0.5, 0.0)]


@pytest.mark.parametrize("group_rows", [3, 4096])
def test_productivity_zones_shuffle_only_in_field_values(
    spark, setting, capsys, group_rows
):
    setting(GROUP_ROWS_SETTING, group_rows)
    values = {"a": (0.25, 0.75), "b": (0.5, 2.0), "c": (float("nan"), [None] * 256)}
    rows = [
        make_evi_row(f"LC08_{name}", DAY, EQUATOR, GREENWICH + n, values[name][n])
        for name in values
        for n in (0, 1)
    ]
    polygons = {
        1: box_wkt(0, -PIXEL, PIXEL, 0),
        2: box_wkt(15 * PIXEL, -PIXEL, 17 * PIXEL, 0),
    }
    joined_df = zonal.join_tiles_to_fields(
        table(spark, "evi_tiles", rows),
        zonal.store_field_boxes(live_fields(make_fields_df(spark, polygons))),
    )
    zones_df = zonal.productivity_zones(joined_df)
    zones_df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput .*field_id.*", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "cells" in columns for columns in exchange_inputs
    )
    y, x = 16 * EQUATOR, 16 * GREENWICH
    expected = [
        (1, y, x, 2, 1.0, "average"),
        (2, y, x + 15, 2, 0.75, "low"),
        (2, y, x + 16, 1, 1.5, "high"),
    ]
    assert collect_sorted_rows(zones_df) == expected


def test_weekly_interpolation_fills_only_short_gaps(spark):
    rows = [
        (1, DAY + timedelta(offset), evi)
        for offset, evi in [(-2, 0.2), (2, 0.6), (7, 0.3), (77, 0.9)]
    ]
    weekly_df = field_series.interpolate_weekly(
        table(spark, "field_id bigint, capture_date date, evi double", rows)
    )
    assert [row[2:] for row in collect_sorted_rows(weekly_df)] == [
        (pytest.approx(0.4), 4),
        (0.3, 0),
        *[(None, 70)] * 9,
        (0.9, 0),
    ]


def test_rerun_overwrites_only_affected_partitions(spark, tmp_path):
    def write_rows(*rows: tuple):
        return overwrite_partitions(
            table(spark, "year_month string, n int", rows),
            f"{tmp_path}/t",
            ["year_month"],
        )

    write_rows(("202101", 1), ("202102", 2))
    assert (
        collect_sorted_rows(write_rows(("202102", 3)))
        == collect_sorted_rows(write_rows())
        == [("202101", 1), ("202102", 3)]
    )


def test_approximations_are_exact_on_small_input_with_invalid_values(spark):
    cells = [0.25, 0.5, 0.75, 1.0, 0.0, 1.5, float("nan"), float("inf"), -9999.0] + [
        None
    ] * 247
    days = dict(a=date(2020, 12, 31), b=date(2021, 1, 1), c=date(2021, 1, 31))
    rows = [
        make_evi_row(f"LC08_{name}", day, 0, 0, cells) for name, day in days.items()
    ] * 2
    rows += [
        make_evi_row("S2_one", DAY, 0, 0, [None] * 255 + [0.125]),
        make_evi_row("LE07_short", DAY, 0, 0, [0.5]),
    ]
    tiles_df = make_valid_tiles(
        spark, *rows, make_evi_row("LE07_blank", date(2021, 3, 1), 0, 0, -9999.0)
    )
    assert collect_sorted_rows(monitoring.approximate_coverage(tiles_df)) == [
        ("202012", 4, 4, 4),
        ("202101", 8, 4, 4),
        ("202106", 1, 1, 5),
    ]
    assert collect_sorted_rows(monitoring.approximate_quantiles(tiles_df)) == [
        *(
            ("l8", month, count, 0.25, 0.5, 1.0)
            for month, count in (("202012", 4), ("202101", 8), ("all", 12))
        ),
        *(("sentinel", month, 1, 0.125, 0.125, 0.125) for month in ("202106", "all")),
    ]
    [statistics] = collect_sorted_rows(
        granules.statistics(tiles_df.where("product_id = 'LC08_a'"))
    )
    assert statistics[1:] == (4, 0.25, 1.0, 0.625, pytest.approx(0.279508, abs=1e-6))


def test_approximate_quantiles_are_within_rank_error(spark, data_dir):
    values = run_sql(
        data_dir,
        f"WITH {EVI_PIXELS} SELECT sensor, unnest([year_month, 'all']) AS month, evi FROM valid_pixels",
    )
    groups = {
        key: rows.evi.to_numpy()
        for key, rows in values.to_pandas().groupby(["sensor", "month"])
    }
    actual = collect_sorted_rows(granule_queries.approx_evi_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*key, len(group)) for key, group in sorted(groups.items())
    ]
    for sensor, month, _, *estimates in actual:
        for quantile, estimate in zip((0.02, 0.5, 0.98), estimates):
            assert np.mean(groups[sensor, month] < estimate) <= quantile + 0.002
            assert np.mean(groups[sensor, month] <= estimate) >= quantile - 0.002


def test_approximate_coverage_is_within_two_percent(spark, data_dir):
    actual = collect_sorted_rows(
        granule_queries.approx_observed_pixels(spark, data_dir)
    )
    exact = collect_sorted_rows(run_sql(data_dir, EXACT_OBSERVED_PIXELS))
    assert actual == [
        (*row[:2], *(pytest.approx(count, rel=0.02) for count in row[2:]))
        for row in exact
    ]
