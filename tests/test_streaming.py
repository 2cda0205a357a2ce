"""Streaming job tests. Each stream fails after processing a batch but before committing it, forcing one replay."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    L8_PRODUCT,
    DEFAULT_TIMESTAMP,
    RUN_DAY,
    make_band_rows,
    make_evi_row,
    make_fields_df,
    make_mtl_row,
    collect_sorted_rows,
    scene_file_paths,
    make_listing_rows,
    table,
)
from tests.counters import shuffled_rows
from tests.plain.geometry import box_wkt
from verdance.operators.acquisition.scenes import scene_entries
from verdance.operators.acquisition.selection import SceneFilter
from verdance.operators.analysis.zonal import store_field_boxes
from verdance.operators.spatial.shapes import live_fields
from verdance.streaming.acquisition import (
    NewScenesJob,
    SceneReadinessJob,
    TransferVolumeJob,
)
from verdance.streaming.base import StreamJob, read_input_stream
from verdance.streaming.imagery import FieldAlertsJob, RunningMosaicJob, TileEviJob

DAY = date(2021, 6, 1)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Append input rows, run the job with an injected failure, restart it, and return its stored output."""

    def run(
        job: StreamJob, table_name: str, rows: list, transform=lambda stream: stream
    ) -> list[tuple]:
        table(spark, table_name, rows).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
        stream = transform(read_input_stream(spark, table_name, f"{tmp_path}/arrivals"))
        process_batch = job.absorb

        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(job, "absorb", process_batch_then_fail)
            job.catch_up(stream)
        return collect_sorted_rows(job.catch_up(stream))

    return run


def test_new_scenes_deduplicates_urls_and_checks_current_catalogue(
    spark, tmp_path, deliver
):
    cells_df = table(
        spark,
        "grid_system string, cell_id string, by_field boolean",
        [("wrs", "001002", True)],
    )
    job = NewScenesJob(
        f"{tmp_path}/job",
        cells_df,
        SceneFilter(date(2018, 1, 1)),
        f"{tmp_path}/catalogue",
    )

    def ingest_entries(*entries: tuple) -> list[str]:
        base_row = dict(
            product_id="p", wrs_path=1, wrs_row=2, listed_at=DEFAULT_TIMESTAMP
        )
        rows = [
            dict(base_row, download_url=url, acquisition_date=day, cloud_cover=cloud)
            for url, day, cloud in entries
        ]
        return [
            row[1]
            for row in deliver(
                job, "l8_index", rows, lambda stream: scene_entries({"l8": stream})
            )
        ]

    assert ingest_entries(
        ("a", "2018-01-01", 5), ("a", "2018-01-01", 6), ("b", "2018-02-02", 90)
    ) == ["a"]
    table(
        spark, "published_granules", [("/m/l800100220180101T.tif", DAY)]
    ).write.parquet(f"{tmp_path}/catalogue")
    assert ingest_entries(
        ("a", "2018-01-01", 99), ("a2", "2018-01-01", 5), ("b", "2018-02-02", 9)
    ) == ["a", "b"]


def test_scene_is_ready_after_last_required_file_and_late_files_update_ready_time(
    spark, tmp_path, deliver
):
    job = SceneReadinessJob(
        f"{tmp_path}/job",
        table(spark, "manifest_lines", [(RUN_DAY, "l8", "selected", "s3://b/p")]),
    )
    *bands, metadata = scene_file_paths("l8", "p")
    later = DEFAULT_TIMESTAMP + timedelta(days=400)
    earlier = DEFAULT_TIMESTAMP + timedelta(seconds=5.9)
    assert (
        deliver(
            job,
            "store_objects",
            make_listing_rows("b/p", bands) + make_listing_rows("b/p_bak", [metadata]),
        )
        == []
    )
    metadata_rows = make_listing_rows("b/p", [metadata], modified=later)
    assert deliver(job, "store_objects", metadata_rows) == [
        ("l8", "b/p", DEFAULT_TIMESTAMP, later, 400 * 86_400)
    ]
    out_of_order_rows = make_listing_rows("b/p", ["old_MTL.txt"], modified=earlier)
    assert deliver(job, "store_objects", out_of_order_rows) == [
        ("l8", "b/p", DEFAULT_TIMESTAMP, earlier, 5)
    ]


def test_transfer_volume_deduplicates_objects_and_scenes_across_batches(
    spark, tmp_path, deliver
):
    job = TransferVolumeJob(spark, f"{tmp_path}/job")
    initial_rows = make_listing_rows("landing/l8", ["p/a", "p/b.000", "log"])
    assert deliver(
        job, "store_objects", initial_rows + make_listing_rows("source/l8/p", ["a"])
    ) == [("landing", DEFAULT_TIMESTAMP, 3, 30, 1, 1)]
    next_hour = datetime(2022, 3, 1, 13)
    new_rows = make_listing_rows(
        "landing/l8", ["p/c", "q/a"], modified=next_hour - timedelta(microseconds=1)
    )
    new_rows += make_listing_rows("landing/l8/p", ["d"], size=1, modified=next_hour)
    assert deliver(job, "store_objects", initial_rows + new_rows) == [
        ("landing", DEFAULT_TIMESTAMP, 5, 50, 2, 1),
        ("landing", next_hour, 1, 1, 1, 0),
    ]


def test_tile_evi_is_computed_once_when_all_inputs_have_arrived(
    spark, tmp_path, deliver
):
    job = TileEviJob(
        f"{tmp_path}/job", table(spark, "scene_files", [make_mtl_row(L8_PRODUCT)])
    )
    band_rows = [
        row
        for band, digital_number in dict(B2=500, B4=1000, B5=4000).items()
        for row in make_band_rows(L8_PRODUCT, band, [[digital_number] * 18])
    ]
    mask_arrival = DEFAULT_TIMESTAMP + timedelta(days=9)
    mask, other_mask = make_band_rows(
        L8_PRODUCT, "MASK", [[2, 3] + [1] * 16], arrived=mask_arrival
    )
    assert deliver(job, "band_tiles", band_rows * 2) == []
    [evi_row] = deliver(job, "band_tiles", [mask, dict(other_mask, cells=[1])])
    assert evi_row[:6] == (
        L8_PRODUCT,
        0,
        0,
        mask_arrival,
        14,
        pytest.approx(0.461538, abs=1e-6),
    )
    assert deliver(job, "band_tiles", [*band_rows, mask]) == [evi_row]


def test_older_capture_fills_mosaic_gaps_without_overwriting(spark, tmp_path, deliver):
    job = RunningMosaicJob(spark, f"{tmp_path}/job")
    old_day = date(2019, 1, 1)
    nodata_cells = [-9999.0] * 254
    latest_pixel = (0, 0, 0.5, DAY, "LC08_b")
    assert deliver(
        job,
        "evi_tiles",
        [make_evi_row("LC08_b", DAY, 0, 0, [0.5, float("nan"), *nodata_cells])],
    ) == [latest_pixel]
    late_rows = [
        make_evi_row("S2_old", old_day, 0, 0, [0.25, 0.25, *nodata_cells]),
        make_evi_row("LC08_a", DAY, 0, 0, [0.75, 7.0, *nodata_cells]),
    ]
    assert deliver(job, "evi_tiles", late_rows) == [
        latest_pixel,
        (0, 1, 0.25, old_day, "S2_old"),
    ]


def test_late_tiles_create_update_and_retract_alerts(spark, tmp_path, deliver):
    job = FieldAlertsJob(
        f"{tmp_path}/job",
        store_field_boxes(
            live_fields(make_fields_df(spark, {7: box_wkt(-1, -1, 1, 1)}))
        ),
    )

    def ingest_granules(*granules: tuple[str, int, float]) -> list[tuple]:
        rows = [
            make_evi_row(
                f"LC08_{name}", DAY + timedelta(offset), 90 * 256, 180 * 256, evi
            )
            for name, offset, evi in granules
        ]
        return deliver(job, "evi_tiles", rows)

    assert ingest_granules(("a", 0, 0.75), ("b", 20, 0.25)) == [
        (7, DAY + timedelta(20), 0.25, DAY, 0.75)
    ]
    assert ingest_granules(("b", 20, 0.25), ("c", 20, 0.75)) == [
        (7, DAY + timedelta(20), 0.5, DAY, 0.75)
    ]
    assert ingest_granules(("d", 10, 0.625)) == []


def test_alerts_shuffle_tiles_once_and_do_not_reshuffle_fields(spark, tmp_path):
    distant_fields = {
        100 + n: box_wkt(10 + n / 100, 10, 10.001 + n / 100, 10.001) for n in range(300)
    }
    field_wkts = {
        7: box_wkt(-1, -1, 1, 1),
        8: box_wkt(0.001, -0.002, 0.002, -0.001),
        9: None,
        **distant_fields,
    }
    job = FieldAlertsJob(
        f"{tmp_path}/job",
        store_field_boxes(live_fields(make_fields_df(spark, field_wkts))),
    )

    def run_batch(rows: list[tuple]) -> tuple[list[tuple], list[int]]:
        table(spark, "evi_tiles", rows).write.mode("append").parquet(
            f"{tmp_path}/arrivals"
        )
        with shuffled_rows(spark) as shuffle_counts:
            alerts_df = job.catch_up(
                read_input_stream(spark, "evi_tiles", f"{tmp_path}/arrivals")
            )
        return collect_sorted_rows(alerts_df), shuffle_counts

    def make_tile_rows(day: date, evi: float) -> list[tuple]:
        return [
            make_evi_row(f"LC08_{name}", day, 90 * 256, 180 * 256 + x, evi)
            for name in "abc"
            for x in range(37)
        ]

    later = DAY + timedelta(5)
    assert (
        run_batch([make_evi_row("LC08_broken", DAY, 90 * 256, 180 * 256, [0.1])])[0]
        == []
    )
    assert run_batch(make_tile_rows(DAY, 0.75))[0] == []
    tiles = make_tile_rows(later, 0.25)
    alerts, shuffle_counts = run_batch(
        [*tiles, tiles[0], make_evi_row("LC08_empty", later, 90 * 256, 180 * 256, None)]
    )
    assert alerts == [(field_id, later, 0.25, DAY, 0.75) for field_id in (7, 8)]
    assert [count for count in shuffle_counts if count >= len(tiles)] == [
        len(tiles) + 1
    ]
