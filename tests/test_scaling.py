"""Check that the code paths for large or skewed data give the same results as those for small data."""

from __future__ import annotations

import re
from datetime import date
from threading import Barrier

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import make_evi_row, collect_sorted_rows, table
from tests.comparison import assert_same_rows, run_sql
from verdance.operators.analysis import composites
from verdance.queries import (
    bands,
    clouds,
    clouds_sql,
    field_series,
    field_series_sql,
    fields,
    fields_sql,
    granules,
    granules_sql,
    scenes,
    scenes_sql,
    stores,
    stores_sql,
    streams,
    streams_sql,
)
from verdance.scaling.lookup import BROADCAST_SETTING, GROUP_ROWS_SETTING, LookupTable
from verdance.scaling.percentiles import exact_percentile
from verdance.scaling.staging import cached, materialize, run_concurrently
from verdance.sources.storage import fresh_folder


@pytest.fixture
def nothing_is_small(setting):
    setting(BROADCAST_SETTING, 0)
    setting(GROUP_ROWS_SETTING, 1)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, nothing_is_small, how):
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
    )
    lookup_df = table(
        spark,
        "key bigint, name string",
        [(7, "a"), (7, "b"), (4, "c"), (None, "d"), (5, "e")],
    )
    lookup = LookupTable(lookup_df, ["key"])
    assert not lookup.is_small
    assert_same_rows(lookup.join(skewed_df, how), skewed_df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("row_type", "table_type"), [("int", "bigint"), ("bigint", "int")]
)
def test_hot_key_matches_across_join_key_types(
    spark, nothing_is_small, row_type, table_type
):
    skewed_df = spark.range(1000).withColumn("key", F.lit(1).cast(row_type))
    assert (
        LookupTable(table(spark, f"key {table_type}, name string", [(1, "a")]), ["key"])
        .join(skewed_df)
        .count()
        == 1000
    )


@pytest.mark.parametrize("n_rows", [0, 20_000])
def test_uniform_keys_are_joined_without_salting(
    spark, nothing_is_small, capsys, n_rows
):
    joined = LookupTable(spark.range(0, 20_000, 2), ["id"]).join(spark.range(n_rows))
    assert (
        "salt" not in get_query_plan(joined, capsys) and joined.count() == n_rows // 2
    )


def test_cached_dataframe_is_unpersisted_after_failure(spark):
    with pytest.raises(ZeroDivisionError), cached(spark.range(7)) as df:
        assert df.storageLevel.useDisk
        df.count() / 0
    assert not df.storageLevel.useDisk


def test_jobs_run_concurrently_and_all_finish_before_an_error_is_raised(spark):
    barrier, counts = Barrier(2, timeout=60), []
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(4).count())
        )
    assert counts == [4]


def test_materialize_uses_reliable_checkpoint(spark):
    materialized_df = materialize(
        spark.range(100).selectExpr("uuid() AS draw").repartition(4)
    )
    assert (
        not materialized_df.is_cached
        and "ReliableCheckpointRDD" in materialized_df.rdd.toDebugString().decode()
    )
    assert spark.conf.get("spark.checkpoint.dir", "") in fresh_folder(spark, "any")


def test_hot_key_is_spread_across_partitions(spark, nothing_is_small, setting):
    setting("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(8000).withColumn("key", F.lit(1))
    joined = LookupTable(
        table(spark, "key int, name string", [(1, "a")]), ["key"]
    ).join(skewed_df)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                joined.groupBy(F.spark_partition_id()).count()
            )
        )
        < 4000
    )


def test_broadcast_size_estimate_includes_nested_values(spark, setting):
    setting(BROADCAST_SETTING, 10_000)
    schema = "key int, parts array<struct<text: string, cells: array<int>>>"
    assert LookupTable(
        table(spark, schema, [(1, [("a", [1]), (None, None)]), (2, None)]), ["key"]
    ).is_small
    assert not LookupTable(
        table(spark, schema, [(1, [("a" * 6000, [1] * 600)])]), ["key"]
    ).is_small


@pytest.mark.parametrize("sortable", [1, 10**6])
@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.825, 1.0])
def test_percentiles_are_exact_for_any_distribution(spark, fraction, sortable):
    rng = np.random.default_rng(6)
    groups = {
        "spread": rng.random(2001),
        "bunched": 0.5 + rng.random(1500) * 1e-9,
        "outside": rng.normal(-50, 100, 700),
        "tied": rng.integers(0, 3, 400) / 4,
        "single": np.array([3.0]),
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ] + [("none", None)]
    percentiles_df = exact_percentile(
        table(spark, "name string, v double", rows),
        ["name"],
        "v",
        fraction,
        sortable=sortable,
    )
    assert dict(collect_sorted_rows(percentiles_df)) == pytest.approx(
        {name: np.quantile(v, fraction) for name, v in groups.items()}, rel=1e-14
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (scenes.selection_funnel, scenes_sql.SELECTION_FUNNEL),
        (scenes.substitute_cloudy_scenes, scenes_sql.SUBSTITUTE_CLOUDY_SCENES),
        (fields.field_blocks, fields_sql.FIELD_BLOCKS),
        (stores.plan_transfers, stores_sql.PLAN_TRANSFERS),
        (clouds.detect_clouds_landsat, clouds_sql.DETECT_CLOUDS_LANDSAT),
        (granules.mosaic_latest, granules_sql.MOSAIC_LATEST),
        (granules.monthly_composites, granules_sql.MONTHLY_COMPOSITES),
        (granules.harmonize_sensors, granules_sql.HARMONIZE_SENSORS),
        (granules.pixel_evi_trend, granules_sql.PIXEL_EVI_TREND),
        (
            field_series.field_productivity_zones,
            field_series_sql.FIELD_PRODUCTIVITY_ZONES,
        ),
        (field_series.field_evi_series, field_series_sql.FIELD_EVI_SERIES),
        (streams.stream_scene_readiness, streams_sql.STREAM_SCENE_READINESS),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_queries_match_reference_sql_without_broadcasting_or_collecting_groups(
    spark, data_dir, nothing_is_small, query, statement
):
    assert_same_rows(query(spark, data_dir), run_sql(data_dir, statement))


@pytest.mark.parametrize("group_rows", [1, 4096])
@pytest.mark.parametrize(
    "combine", [composites.latest_mosaic, composites.monthly_composites]
)
def test_composites_drop_empty_tiles_regardless_of_group_size_limit(
    spark, setting, combine, group_rows
):
    setting(GROUP_ROWS_SETTING, group_rows)
    values = {(0, "a"): 0.5, (0, "b"): -9999.0, (1, "a"): float("nan"), (1, "b"): 2.0}
    rows = [
        make_evi_row(f"LC08_{name}", date(2021, 6, 1), 0, x, value)
        for (x, name), value in values.items()
    ]
    assert collect_sorted_rows(
        combine(table(spark, "evi_tiles", rows)), "tile_x", "n_values"
    ) == [(0, [1] * 256)]


def test_monthly_composites_use_no_python_udfs(spark, capsys):
    cells_by_day = {
        1: [0.25, 0.5, None, 0.0],
        2: [0.75, 0.125, 1.0, None],
        3: [0.75, float("nan"), 2.0, -9999.0],
    }
    rows = [
        make_evi_row(f"LC08_{day}", date(2021, 6, day), 0, 0, cells * 64)
        for day, cells in cells_by_day.items()
    ]
    monthly_df = composites.monthly_composites(table(spark, "evi_tiles", rows))
    assert not re.search("Python|InArrow|InPandas", get_query_plan(monthly_df, capsys))
    first_day = date(2021, 6, 1)
    second_day = date(2021, 6, 2)
    expected = (
        [3, 2, 1],
        [0.75, 0.5, 1.0],
        [0.75, 0.3125, 1.0],
        [second_day, first_day, second_day],
    )
    assert collect_sorted_rows(monthly_df, *composites.COMPOSITE_LAYERS) == [
        tuple([*layer, None] * 64 for layer in expected)
    ]


@pytest.mark.parametrize(
    "query",
    [granules.harmonize_sensors, granules.evi_change_map, granules.pixel_evi_trend],
)
def test_unsplit_groups_are_not_shuffled_by_pixel(spark, data_dir, capsys, query):
    assert not re.search(
        r"hashpartitioning\(.*spot", get_query_plan(query(spark, data_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        bands.masked_evi,
        bands.reproject_evi,
        bands.stack_sentinel_bands,
        clouds.spectral_cloud_tests,
    ],
)
def test_pixel_arithmetic_uses_one_tile_shuffle_and_no_python_udfs(
    spark, data_dir, capsys, query
):
    plan = get_query_plan(query(spark, data_dir), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert not re.search("Python|InArrow|InPandas", plan)
    assert re.search(r"PushedFilters: .*In\(band", plan) and "arrived_at" not in plan


@pytest.mark.parametrize(
    "query",
    [fields.covering_cells, fields.field_countries, field_series.field_cloud_cover],
)
def test_spatial_joins_are_equi_joins(spark, data_dir, capsys, query):
    assert not re.search(
        "Cartesian|NestedLoop", get_query_plan(query(spark, data_dir), capsys)
    )
