"""Tests for scene index ingestion, scene selection and manifest output."""

from __future__ import annotations

import gzip
from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DEFAULT_TIMESTAMP,
    RUN_DAY,
    make_fields_df,
    collect_sorted_rows,
    table,
)
from tests.plain.geometry import box_wkt
from verdance.operators.acquisition import scene_reports
from verdance.operators.acquisition.scenes import scene_entries
from verdance.operators.spatial.shapes import fallback_field_points
from verdance.plans import selection
from verdance.plans.scene_tables import SceneTable, load_scene_indexes
from verdance.plans.selection import MapLayers, select_scenes
from verdance.sources.scene_index import read_index_csv, write_index_csv

DATE_RANGE_2018 = dict(start=date(2018, 1, 1), end=date(2019, 1, 1))


def make_l8_row(
    url: str | None,
    day: str = "2018-06-12",
    cloud: float | None = 10,
    path: int = 1,
    **overrides,
) -> dict:
    row = dict(
        download_url=url,
        acquisition_date=f"{day} 09:01:02.5",
        cloud_cover=cloud,
        wrs_path=path,
        wrs_row=2,
    )
    return {"product_id": "p", "listed_at": DEFAULT_TIMESTAMP, **row, **overrides}


def make_s2_row(
    url: str, sensing_date: str, generation_time: str = "2018-06-13", **overrides
) -> dict:
    times = dict(
        sensing_time=f"{sensing_date}T09:01:02.500000Z",
        generation_time=generation_time,
        listed_at=DEFAULT_TIMESTAMP,
    )
    return {
        "granule_id": "g",
        "base_url": url,
        "mgrs_tile": "34TFR",
        "cloud_cover": 99,
        **times,
        **overrides,
    }


def read_manifest_lines(root, stage: str, sensor: str, day: date) -> list[str]:
    partition_dir = root / f"stage={stage}" / f"sensor={sensor}" / f"run_day={day}"
    assert partition_dir.is_dir()
    return sorted(
        line
        for path in partition_dir.glob("*.csv")
        for line in path.read_text().splitlines()
    )


@pytest.fixture
def layers(spark) -> MapLayers:
    cells = [
        ("wrs", path, 2, None, box_wkt(2 * path - 2, 0, 2 * path, 2))
        for path in (1, 2, 3, 4)
    ]
    return MapLayers(
        make_fields_df(spark, {1: box_wkt(1, 1, 2, 1.5), 2: box_wkt(4.5, 1, 5, 1.5)}),
        table(
            spark,
            "countries",
            [("XA", "EU", box_wkt(0, 0, 1, 1)), ("XB", "SA", box_wkt(4, 0, 6, 2))],
        ),
        table(
            spark,
            "grid_cells",
            [*cells, ("mgrs", None, None, "34TFR", box_wkt(0, 0, 2, 2))],
        ),
    )


def test_selection_filter_boundaries_and_reruns(spark, layers, tmp_path):
    included_rows = [
        make_l8_row("first day", "2018-01-01"),
        make_l8_row("at the limit", cloud=60),
        make_l8_row("unknown cloud", cloud=-1),
        make_l8_row("touched cell", path=2),
    ]
    excluded_rows = [
        make_l8_row("end day", "2019-01-01"),
        make_l8_row("no real day", "2018-02-30"),
        make_l8_row("just too cloudy", cloud=60.01),
        make_l8_row("no cloud", cloud=None),
        make_l8_row("other continent", path=3),
        make_l8_row("published", "2018-03-03"),
        make_l8_row(""),
    ]
    index_df = table(spark, "l8_index", (included_rows + excluded_rows) * 2)
    expected_urls = sorted(row["download_url"] for row in included_rows)
    published_rows = [
        ("/a/l800100220180303T.tif", date(2018, 3, 3)),
        ("/a/l800100220180101T.tif", date(2017, 12, 31)),
    ]

    def run_selection(run_day: date) -> list[tuple]:
        published_df = table(
            spark, "published_granules", [*published_rows, (None, RUN_DAY)]
        )
        return collect_sorted_rows(
            select_scenes(
                "l8",
                index_df,
                layers,
                published_df,
                str(tmp_path),
                run_day=run_day,
                continents="EU",
                **DATE_RANGE_2018,
            )
        )

    yesterday = RUN_DAY - timedelta(days=1)
    selected_rows = run_selection(yesterday)
    assert (
        selected_rows == run_selection(RUN_DAY)
        and [row[0] for row in selected_rows] == expected_urls
    )
    published_rows += [
        (f"/b/{scene_id}T000000.tif", RUN_DAY) for _, scene_id, _ in selected_rows
    ]
    assert (
        run_selection(RUN_DAY)
        == []
        == read_manifest_lines(tmp_path, "selected", "l8", RUN_DAY)
    )
    assert read_manifest_lines(tmp_path, "selected", "l8", yesterday) == expected_urls


def test_sentinel_filters_on_generation_time_and_uses_sensing_date_in_scene_id(
    spark, layers, tmp_path
):
    rows = [
        make_s2_row("old", "2016-05-05"),
        make_s2_row("late", "2018-05-05", "2019-01-01"),
        make_s2_row("bad", "2018-05-05", "?"),
    ]
    index_df = table(
        spark,
        "s2_index",
        [*rows, make_s2_row("lower case", "2018-05-05", mgrs_tile="34tfr")],
    )
    inputs = (
        "sentinel",
        index_df,
        layers,
        table(spark, "published_granules", []),
        str(tmp_path),
    )
    options = dict(run_day=RUN_DAY, countries=["XA"], **DATE_RANGE_2018)
    assert collect_sorted_rows(select_scenes(*inputs, **options)) == [
        ("old", "s2T34TFR20160505", False)
    ]
    assert collect_sorted_rows(select_scenes(*inputs, **options, cloud_limit=50)) == []


def test_point_on_cell_boundary_selects_both_cells(spark, layers, tmp_path):
    points_df = fallback_field_points(
        table(spark, "field_shapes", [(9, "points", None, None, "POINT(6 1)")])
    )
    index_df = table(
        spark,
        "l8_index",
        [make_l8_row(f"path {path}", path=path) for path in (1, 3, 4)],
    )
    inputs = (
        "l8",
        index_df,
        layers,
        table(spark, "published_granules", []),
        str(tmp_path),
    )
    selected_df = select_scenes(
        *inputs, run_day=RUN_DAY, continents=["SA"], points=points_df, **DATE_RANGE_2018
    )
    assert collect_sorted_rows(selected_df, "url", "points_only") == [
        ("path 3", False),
        ("path 4", True),
    ]


@pytest.mark.parametrize(
    ("sensor", "region"),
    [
        ("l9", dict(countries=["XA"])),
        ("l8", {}),
        ("l8", dict(countries=["XA"], continents=["EU"])),
    ],
)
def test_select_scenes_rejects_invalid_arguments(
    spark, layers, tmp_path, sensor, region
):
    index_df = table(spark, "l8_index", [])
    published_df = table(spark, "published_granules", [])
    with pytest.raises(ValueError):
        select_scenes(
            sensor,
            index_df,
            layers,
            published_df,
            str(tmp_path),
            run_day=RUN_DAY,
            **DATE_RANGE_2018,
            **region,
        )
    assert not list(tmp_path.iterdir())


def test_repaired_geometry_cache_is_invalidated_only_when_active_fields_change(
    spark, layers, tmp_path, monkeypatch
):
    def collect_geometries(
        shapes_df, fields_dir: str | None = str(tmp_path)
    ) -> list[tuple]:
        return sorted(
            replace(layers, field_shapes=shapes_df, fields_dir=fields_dir)
            .field_outlines()
            .collect()
        )

    fields_df = make_fields_df(
        spark, {1: "POLYGON((0 0,2 2,2 0,0 2,0 0))", 2: box_wkt(5, 5, 6, 6), 3: None}
    )
    expected = collect_geometries(fields_df, None)
    assert len(expected) == 2 and collect_geometries(fields_df) == expected
    with monkeypatch.context() as patch:
        patch.delattr(selection, "live_fields")
        deleted_df = make_fields_df(spark, {4: box_wkt(7, 7, 8, 8)}).withColumn(
            "deleted", F.lit("T")
        )
        assert (
            collect_geometries(
                fields_df.withColumn("crop", F.lit("rye")).union(deleted_df)
            )
            == expected
        )
    assert (
        collect_geometries(fields_df.filter("field_id > 1")) == expected[1:]
        and collect_geometries(fields_df.limit(0)) == []
    )


def test_index_csv_round_trip(spark, tmp_path):
    urls = [None, "", " padded ", 'a,"b"\\', "two\nlines", "№"]
    base_row = dict(
        sensing_time=datetime(2018, 1, 1, 0, 0, 0, 123_456),
        total_size=2**33,
        cloud_cover=0.1,
        listed_at=DEFAULT_TIMESTAMP,
    )
    index_df = table(
        spark,
        "landsat_index",
        [dict(base_row, scene_id="#s", base_url=url) for url in urls],
    )
    write_index_csv(index_df, f"{tmp_path}/index")
    assert list((tmp_path / "index").glob("*.csv.gz"))
    assert collect_sorted_rows(
        read_index_csv(spark, "l7", f"{tmp_path}/index")
    ) == collect_sorted_rows(index_df)


@pytest.mark.parametrize(
    "bad_line", ["p,e,2018-06-12,cloudy,L1,1,2,0,0,1,1,u", "p,e,2018-06-12,5,L1,1,2"]
)
def test_provider_csv_is_read_by_position_and_fails_on_malformed_rows(
    spark, tmp_path, bad_line
):
    valid_csv = (
        "a,b,c,d,e,f,g,h,i,j,k,l\r\np,e,2018-06-12 09:01:02.5,5,L1,1,2,0,0,1,1,u\r\n"
    )
    (tmp_path / "good.csv.gz").write_bytes(gzip.compress(valid_csv.encode()))
    (tmp_path / "bad.csv.gz").write_bytes(
        gzip.compress((valid_csv + bad_line).encode())
    )
    [(url, cloud, listed_at)] = collect_sorted_rows(
        read_index_csv(spark, "l8", f"{tmp_path}/good.csv.gz", False),
        "download_url",
        "cloud_cover",
        "listed_at",
    )
    assert (url, cloud) == ("u", 5) and listed_at > DEFAULT_TIMESTAMP
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_index_csv(spark, "l8", f"{tmp_path}/bad.csv.gz", False).collect()


def test_gzip_file_is_decompressed_once_and_parsed_in_parallel(spark, tmp_path):
    header = "a,b,c,d,e,f,g,h,i,j,k,l\n"
    urls = [f'u,"{n}"' for n in range(2000)]
    lines = (f'p,e,2018-06-12,5,L1,1,2,0,0,1,1,"u,""{n}"""\n' for n in range(len(urls)))
    (tmp_path / "large.csv.gz").write_bytes(
        gzip.compress((header + "".join(lines)).encode())
    )
    (tmp_path / "knotted.csv.gz").write_bytes(
        gzip.compress(f'{header}p,e,,5,L1,1,2,0,0,1,1,"two\n\nlines"'.encode())
    )
    index_df = read_index_csv(spark, "l8", str(tmp_path), has_listed_at=False)
    (tmp_path / "large.csv.gz").write_bytes(b"no longer needed")
    rows = collect_sorted_rows(index_df.select("download_url", F.spark_partition_id()))
    assert [url for url, _ in rows] == sorted([*urls, "two\n\nlines"]) and len(
        {partition_id for _, partition_id in rows}
    ) > 8


def test_skips_only_the_header_of_each_file_regardless_of_partitioning(
    spark, tmp_path, setting
):
    def make_csv_bytes(*urls: str, line_ending: str = "\n") -> bytes:
        return "".join(
            f"p,e,2018-06-12,5,L1,1,2,0,0,1,1,{url}{line_ending}"
            for url in ("first", *urls)
        ).encode()

    setting("spark.sql.files.maxPartitionBytes", 1000)
    setting("spark.sql.files.openCostInBytes", 1)
    split_file_urls = [f"u{i}" for i in range(300)]
    (tmp_path / "split.csv").write_bytes(make_csv_bytes(*split_file_urls))
    small_files = [
        make_csv_bytes("first", "a"),
        b"\n \n" + make_csv_bytes("b", line_ending="\r\n") + b"\t\n",
        make_csv_bytes(),
        b"",
    ]
    for i, data in enumerate(small_files):
        (tmp_path / f"{i}.csv.gz").write_bytes(gzip.compress(data))
    rows = collect_sorted_rows(
        read_index_csv(spark, "l8", str(tmp_path), has_listed_at=False), "download_url"
    )
    assert [url for (url,) in rows] == sorted([*split_file_urls, "first", "a", "b"])


def test_load_quarantines_invalid_rows_with_reason(spark, tmp_path):
    rows = [
        make_l8_row("kept"),
        make_l8_row("kept"),
        make_l8_row(None),
        make_l8_row("far", path=1000),
        make_l8_row("undated", "unknown"),
    ]
    write_index_csv(table(spark, "l8_index", rows), f"{tmp_path}/csv")
    assert collect_sorted_rows(
        load_scene_indexes(spark, {"l8": f"{tmp_path}/csv"}, str(tmp_path)), "url"
    ) == [("kept",)]
    assert (tmp_path / "scenes" / "sensor=l8" / "sensing_month=201806").is_dir()
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "url", "reason"
    )
    assert quarantined_rows == [
        (None, "no_url"),
        ("far", "no_cell"),
        ("undated", "no_sensing_day"),
    ]


def test_merge_is_commutative_and_atomic(spark, tmp_path):
    def make_entries_df(*rows: dict):
        return scene_entries({"l8": table(spark, "l8_index", rows)})

    later_timestamp = DEFAULT_TIMESTAMP + timedelta(days=1)
    first_batch = make_entries_df(
        make_l8_row("a", cloud=5),
        make_l8_row("b", cloud=None),
        make_l8_row("b", cloud=70),
    )
    second_batch = make_entries_df(
        make_l8_row("a", cloud=None, listed_at=later_timestamp),
        make_l8_row("b", cloud=30),
    )
    forward_table, backward_table = (
        SceneTable(spark, f"{tmp_path}/{name}") for name in ("forward", "backward")
    )
    forward_table.merge(first_batch)
    forward_table.merge(second_batch)
    # Simulate a merge interrupted after writing its last data file but before the _SUCCESS marker.
    max((tmp_path / "forward").glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(forward_table.read(), "url", "cloud_cover") == [
        ("a", 5),
        ("b", 70),
    ]
    forward_table.merge(second_batch)
    for batch in (second_batch, first_batch, second_batch):
        backward_table.merge(batch)
    assert collect_sorted_rows(forward_table.read()) == collect_sorted_rows(
        backward_table.read()
    )
    assert collect_sorted_rows(forward_table.read().drop("sensor", "scene_id")) == [
        ("a", None, DEFAULT_TIMESTAMP, later_timestamp),
        ("b", 30, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
    ]


def test_substitute_scenes_crossing_antimeridian_are_counted_once(spark):
    def make_candidate(
        url: str, day: int, west: float | None, east: float, cloud: float = 20
    ) -> dict:
        return make_s2_row(
            url,
            f"2018-06-{day:02d}",
            cloud_cover=cloud,
            south_lat=1,
            north_lat=2,
            west_lon=west,
            east_lon=east,
        )

    bbox = dict(min_lat=0, max_lat=1, min_lon=179, max_lon=-179)
    cloudy_rows = [
        make_l8_row("crossing", cloud=61, **bbox),
        make_l8_row("upside down", cloud=61, **bbox | dict(min_lat=5)),
    ]
    candidates = [
        make_candidate("both halves", 15, 179.5, -179.5),
        make_candidate("west", 9, -179, -170, cloud=10),
        make_candidate("edge", 20, 170, 179),
    ]
    candidates += [
        make_candidate("too late", 21, 170, 179),
        make_candidate("elsewhere", 12, 0, 9),
        make_candidate("no box", 12, None, 179),
    ]
    entries_df = scene_entries(
        {
            "l8": table(spark, "l8_index", cloudy_rows),
            "sentinel": table(spark, "s2_index", candidates),
        }
    )
    assert collect_sorted_rows(scene_reports.substitute_cloudy_scenes(entries_df)) == [
        ("crossing", 3, "west", -3),
        ("upside down", 0, None, None),
    ]
