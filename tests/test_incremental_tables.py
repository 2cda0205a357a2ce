"""Tests for incremental tables: batches commit atomically, and small batches need little I/O."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    DEFAULT_TIMESTAMP,
    RUN_DAY,
    make_evi_row,
    make_fields_df,
    collect_sorted_rows,
    table,
)
from tests.plain.geometry import box_wkt
from verdance.operators.acquisition.catalogue import filter_unpublished
from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.analysis.zonal import store_field_boxes
from verdance.operators.spatial.shapes import live_fields
from verdance.plans.publishing import add_to_catalogue, publish_granules
from verdance.plans.scene_tables import SceneTable
from verdance.scaling.lookup import BROADCAST_SETTING
from verdance.sources.batch_folders import BatchPartitionedTable
from verdance.sources.catalogue_index import CatalogueIndex
from verdance.streaming.acquisition import NewScenesJob
from verdance.streaming.imagery import FieldAlertsJob, RunningMosaicJob

DAY = date(2021, 6, 1)


def parquet_size_bytes(directory: Path) -> int:
    return sum(path.stat().st_size for path in directory.rglob("*.parquet"))


def get_filesystem_stats(spark) -> list:
    return spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()


def measure_io_ratios(
    spark, directory: Path, job: Callable[[], object]
) -> tuple[float, float]:
    """Run a job and return the bytes read from any file and added to ``directory``, as fractions of its initial size."""

    def get_bytes_read() -> int:
        return sum(stats.getBytesRead() for stats in get_filesystem_stats(spark))

    # Hadoop's filesystem statistics don't count vectored reads.
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    initial_size = parquet_size_bytes(directory)
    bytes_read_before = get_bytes_read()
    try:
        job()
    finally:
        spark.conf.unset("parquet.hadoop.vectored.io.enabled")
    return (get_bytes_read() - bytes_read_before) / initial_size, parquet_size_bytes(
        directory
    ) / initial_size - 1


def make_index_entries(spark, id_range: range):
    """Generate synthetic index entries, 2,000 per month."""
    month = F.date_format(
        F.add_months(F.lit(date(2017, 1, 1)), (F.col("id") / 2000).cast("int")),
        "yyyyMMdd",
    )
    url = F.concat(
        F.lit("s3://b/LC08_L1TP_001002_"),
        month,
        F.lit("_"),
        F.sha2(F.col("id").cast("string"), 256),
    )
    columns = dict(
        sensor=F.lit("l8"),
        url=url,
        scene_id=F.lit("s"),
        cloud_cover=F.lit(5.0),
        listed_at=F.lit(str(DEFAULT_TIMESTAMP)),
    )
    entries_df = (
        spark.range(id_range.start, id_range.stop).withColumns(columns).drop("id")
    )
    return entries_df.withColumn("listed_at", F.col("listed_at").cast("timestamp_ntz"))


def with_scene_ids(entries_df):
    """Give each row from :func:`make_index_entries` a unique synthetic scene ID ending in its URL's sensing date."""
    sensing_date = F.regexp_extract("url", "_([0-9]{8})_", 1)
    return entries_df.withColumn(
        "scene_id", F.concat(F.substring("url", -8, 8), sensing_date)
    )


def write_catalogue(entries_df, path: Path) -> None:
    location = F.concat(F.lit("/maps/202203/"), "scene_id", F.sha2("url", 256)).alias(
        "file_location"
    )
    entries_df.select(location, F.lit(DAY).alias("capture_date")).write.mode(
        "append"
    ).parquet(str(path))


def make_random_tiles(spark, count: int, **columns: str):
    cells_expr = "transform(sequence(0, 255), spot -> float((pmod(xxhash64(id, spot), 999983) + 1) / 999984))"
    column_exprs = (
        dict(
            product_id="'LC08_a'",
            sensor="'l8'",
            capture_date=f"DATE '{DAY}'",
            cells=cells_expr,
        )
        | columns
    )
    return spark.range(count).selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_append_upserts_by_key_and_ignores_uncommitted_or_replayed_batches(
    spark, tmp_path
):
    schema = "key int, step int"
    batch_table = BatchPartitionedTable(
        spark, str(tmp_path), schema, ["key"], ("tens", F.col("key") / 10)
    )
    assert collect_sorted_rows(batch_table.read()) == []
    batch_table.append(table(spark, schema, []), 0)
    assert (
        collect_sorted_rows(batch_table.read())
        == collect_sorted_rows(batch_table.rows_for(table(spark, "key int", [(1,)])))
        == []
    )
    for batch_id, keys in ((9, [1, 2, 25]), (10, [2, 31]), (10, [1]), (11, [25, 40])):
        batch_table.append(
            table(spark, schema, [(key, batch_id) for key in keys]), batch_id
        )
    max(tmp_path.glob("*/_SUCCESS")).unlink()
    assert collect_sorted_rows(batch_table.read()) == [
        (1, 9),
        (2, 10),
        (25, 9),
        (31, 10),
    ]
    assert collect_sorted_rows(
        batch_table.rows_for(table(spark, "key int", [(2,), (2,), (25,), (40,)]))
    ) == [(2, 10), (25, 9)]
    assert collect_sorted_rows(batch_table.rows_for(table(spark, "key int", []))) == []
    batch_table.append(table(spark, schema, [(25, 11)]), 11)
    assert collect_sorted_rows(batch_table.read().filter("key > 20")) == [
        (25, 11),
        (31, 10),
    ]


def test_merging_recent_entries_reads_under_ten_percent_of_scene_table(spark, tmp_path):
    scene_table = SceneTable(spark, str(tmp_path))
    scene_table.merge(make_index_entries(spark, range(60_000)))
    assert (
        measure_io_ratios(spark, tmp_path, lambda: scene_table.read().toArrow())[0]
        > 0.9
    )
    read_ratio, write_ratio = measure_io_ratios(
        spark,
        tmp_path,
        lambda: scene_table.merge(make_index_entries(spark, range(59_950, 60_050))),
    )
    assert (
        read_ratio < 0.1 and write_ratio < 0.01 and scene_table.read().count() == 60_050
    )


def test_new_scenes_batch_reads_under_ten_percent_of_work_list(spark, tmp_path):
    job = NewScenesJob(
        str(tmp_path), spark.range(0), SceneFilter(DAY), f"{tmp_path}/no-catalogue"
    )
    job.absorb(make_index_entries(spark, range(60_000)), 0)
    read_ratio, write_ratio = measure_io_ratios(
        spark,
        tmp_path,
        lambda: job.absorb(make_index_entries(spark, range(59_950, 60_050)), 1),
    )
    assert (
        read_ratio < 0.1
        and write_ratio < 0.01
        and spark.read.parquet(f"{tmp_path}/work_list").count() == 60_050
    )


def test_new_scenes_batch_does_not_copy_large_catalogue(spark, tmp_path):
    def get_bytes_written() -> int:
        return sum(stats.getBytesWritten() for stats in get_filesystem_stats(spark))

    scene_id = F.substring(F.sha2("url", 256), 1, 16)
    catalogue_columns = F.concat(F.lit("/maps/"), scene_id, F.lit(".tif")).alias(
        "file_location"
    ), F.lit(DAY).alias("capture_date")
    make_index_entries(spark, range(120_000)).select(*catalogue_columns).write.parquet(
        f"{tmp_path}/catalogue"
    )
    job = NewScenesJob(
        str(tmp_path), spark.range(0), SceneFilter(DAY), f"{tmp_path}/catalogue"
    )
    bytes_written_before = get_bytes_written()
    job.absorb(
        make_index_entries(spark, range(119_950, 120_050)).withColumn(
            "scene_id", scene_id
        ),
        0,
    )
    assert get_bytes_written() - bytes_written_before < 0.1 * parquet_size_bytes(
        tmp_path / "catalogue"
    )
    assert collect_sorted_rows(job.read(), "url") == collect_sorted_rows(
        make_index_entries(spark, range(120_000, 120_050)), "url"
    )


def test_new_scenes_batch_reads_under_ten_percent_of_growing_catalogue(
    spark, tmp_path, setting
):
    setting(BROADCAST_SETTING, 100_000)
    catalogue_dir = tmp_path / "catalogue"
    batch_df = with_scene_ids(make_index_entries(spark, range(79_950, 80_050)))
    write_catalogue(
        with_scene_ids(make_index_entries(spark, range(80_000))), catalogue_dir
    )
    job = NewScenesJob(
        str(tmp_path), spark.range(0), SceneFilter(DAY), str(catalogue_dir)
    )
    job.absorb(with_scene_ids(make_index_entries(spark, range(5))), 0)
    write_catalogue(
        with_scene_ids(make_index_entries(spark, range(80_000, 80_020))), catalogue_dir
    )
    assert (
        measure_io_ratios(spark, catalogue_dir, lambda: job.absorb(batch_df, 1))[0]
        < 0.1
    )
    assert collect_sorted_rows(job.read(), "url") == collect_sorted_rows(
        make_index_entries(spark, range(80_020, 80_050)), "url"
    )


def test_catalogue_index_tracks_added_rewritten_and_removed_files(
    spark, tmp_path, setting, monkeypatch
):
    setting(BROADCAST_SETTING, 300)
    l8_id = "l800100220180101"
    l7_id = "l700100220190505"
    s2_id = "s2T33UVP20200229"
    malformed_id = "no scene"
    catalogue_dir = tmp_path / "catalogue"
    scenes_df = table(
        spark,
        "scene_id string",
        [(l8_id,), (l7_id,), (s2_id,), (malformed_id,), (None,)],
    )
    index = CatalogueIndex(spark, str(catalogue_dir), f"{tmp_path}/index")

    def write_catalogue_file(file_name: str, *rows: tuple) -> None:
        locations = [scene_id and f"/maps/{scene_id}" for scene_id, _ in rows]
        capture_dates = pa.array([day for _, day in rows], pa.date32())
        pq.write_table(
            pa.table({"file_location": locations, "capture_date": capture_dates}),
            catalogue_dir / file_name,
        )

    def get_unpublished_ids() -> set[str | None]:
        return {
            scene_id
            for (scene_id,) in collect_sorted_rows(
                filter_unpublished(scenes_df, index.rows_for(scenes_df))
            )
        }

    def append_then_fail(*args, original_append=BatchPartitionedTable.append):
        original_append(*args)
        raise InterruptedError

    catalogue_dir.mkdir()
    write_catalogue_file(
        "1.parquet",
        (l8_id, date(2017, 1, 1)),
        (l8_id, DAY),
        (l8_id, None),
        (l7_id, date(2017, 1, 1)),
        (s2_id, None),
        (None, DAY),
    )
    write_catalogue_file("2.parquet", (malformed_id, DAY), (malformed_id, DAY))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchPartitionedTable, "append", append_then_fail)
        get_unpublished_ids()
    assert get_unpublished_ids() == {l7_id, s2_id, None}

    write_catalogue_file("1.parquet", (l7_id, DAY))
    (catalogue_dir / "2.parquet").unlink()
    write_catalogue_file("restored.parquet", (s2_id, DAY))
    os.utime(catalogue_dir / "restored.parquet", (1000, 1000))
    assert get_unpublished_ids() == {l8_id, malformed_id, None}


def test_publishing_detects_existing_granules_without_full_catalogue_scan(
    spark, tmp_path, setting
):
    def publish(*days: str) -> list[tuple]:
        rows = [
            make_evi_row(f"LC08_L1TP_001002_{day}_x", DAY, 0, 0, 0.5) for day in days
        ]
        status_df = publish_granules(
            table(spark, "evi_tiles", rows),
            RUN_DAY,
            f"{tmp_path}/tiles",
            str(catalogue_dir),
        )
        return collect_sorted_rows(status_df, "scene_id", "status")

    setting(BROADCAST_SETTING, 100_000)
    catalogue_dir = tmp_path / "catalogue"
    statuses = []
    write_catalogue(
        with_scene_ids(make_index_entries(spark, range(80_000))), catalogue_dir
    )
    assert publish("20180101") == [("l800100220180101", "added")]
    assert (
        measure_io_ratios(
            spark,
            catalogue_dir,
            lambda: statuses.extend(publish("20180101", "20180102")),
        )[0]
        < 0.1
    )
    assert statuses == [
        ("l800100220180101", "republished"),
        ("l800100220180102", "added"),
    ]
    assert spark.read.parquet(f"{tmp_path}/tiles").count() == 2


def test_adding_granule_reads_under_ten_percent_of_running_mosaic(spark, tmp_path):
    job = RunningMosaicJob(spark, str(tmp_path))
    tile_coords = dict(tile_y="int(id % 100)", tile_x="int(id div 100 * 2000)")
    job.absorb(job.prepare(make_random_tiles(spark, 3000, **tile_coords)), 0)
    new_tiles_df = table(
        spark,
        "evi_tiles",
        [make_evi_row("LC08_b", DAY, y, 30_000, 0.5) for y in (99, 100)],
    )
    read_ratio, write_ratio = measure_io_ratios(
        spark, tmp_path, lambda: job.absorb(job.prepare(new_tiles_df), 1)
    )
    assert read_ratio < 0.1 and write_ratio < 0.01
    assert collect_sorted_rows(job.read().groupBy("product_id").count()) == [
        ("LC08_a", 2999 * 256),
        ("LC08_b", 2 * 256),
    ]


def test_alerts_span_months_and_prune_unneeded_partitions(spark, tmp_path):
    job = FieldAlertsJob(
        str(tmp_path),
        store_field_boxes(
            live_fields(make_fields_df(spark, {7: box_wkt(-1, -1, 1, 1)}))
        ),
    )
    days = [date(2021, 1, 30), date(2021, 3, 3), date(2021, 4, 4), date(2021, 9, 1)]

    def process_batch(batch_id: int, *observations: tuple[date, float]) -> None:
        rows = [
            make_evi_row(f"LC08_{day}", day, 90 * 256, 180 * 256, evi)
            for day, evi in observations
        ]
        job.absorb(table(spark, "evi_tiles", rows), batch_id)

    process_batch(0, (days[0], 1.0), (days[2], 0.25), (days[3], 0.125))
    [pruned_file] = tmp_path.glob("days/*/month=202109/*.parquet")
    pruned_file.rename(tmp_path / "aside")
    pruned_file.write_bytes(b"made-up bytes that no reader could open")
    process_batch(1, (days[1], 0.5))
    (tmp_path / "aside").rename(pruned_file)
    assert collect_sorted_rows(job.read()) == [
        (7, days[1], 0.5, days[0], 1.0),
        (7, days[2], 0.25, days[1], 0.5),
    ]

    # The month partitions read for these two dates contain the last alert, but not its baseline observation.
    process_batch(2, (date(2020, 6, 1), 0.5), (date(2021, 5, 20), 0.5))
    assert collect_sorted_rows(job.read(), "capture_date") == [(days[1],), (days[2],)]


def test_publishing_reads_under_ten_percent_of_existing_data(spark, tmp_path):
    def publish(count: int, day: str) -> None:
        product_id_expr = f"'LC08_L1TP_001002_{day.replace('-', '')}_x'"
        columns = dict(
            product_id=product_id_expr,
            capture_date=f"DATE '{day}'",
            tile_y="0",
            tile_x="int(id)",
        )
        publish_granules(
            make_random_tiles(spark, count, **columns),
            RUN_DAY,
            f"{tmp_path}/tiles",
            f"{tmp_path}/small",
        )

    publish(3000, "2022-03-01")
    assert (
        measure_io_ratios(spark, tmp_path / "tiles", lambda: publish(2, "2022-03-02"))[
            0
        ]
        < 0.1
    )

    def add_catalogue_entries(month: int, count: int) -> None:
        location = F.concat(
            F.lit(f"/maps/{month}/"), F.sha2(F.col("id").cast("string"), 256)
        ).alias("file_location")
        add_to_catalogue(
            spark.range(count).select(location), f"{tmp_path}/large", f"/maps/{month}"
        )

    add_catalogue_entries(202202, 60_000)
    add_catalogue_entries(202203, 50)
    assert (
        measure_io_ratios(
            spark, tmp_path / "large", lambda: add_catalogue_entries(202203, 70)
        )[0]
        < 0.1
    )
    assert spark.read.parquet(f"{tmp_path}/large").count() == 60_070
