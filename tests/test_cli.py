"""End-to-end CLI tests of a daily run, from a scene index and a file-backed store to a published granule."""

from __future__ import annotations

import gzip
import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    L8_PRODUCT,
    DEFAULT_TIMESTAMP,
    PLANTED_CLOUD,
    PLANTED_SHADOW,
    make_arrow_table,
    make_mtl_row,
    make_synthetic_scene,
    collect_sorted_rows,
)
from tests.plain.geometry import box_wkt
from tests.plain.tiff_files import make_geotiff
from verdance.cli import main
from verdance.plans import daily
from verdance.sources import copies
from verdance.sources.manifests import read_manifests

RUN_DAY_ARG = "--run-day 2022-03-15"
SELECTION_ARGS = f"{RUN_DAY_ARG} --start 2018-01-01 --end 2019-01-01 --continents EU"


@pytest.fixture
def root(spark, tmp_path):
    """Create a test dataset with one field, one complete scene and one indexed scene missing from the store."""
    scene_dir = tmp_path / "store" / "source" / L8_PRODUCT
    scene_dir.mkdir(parents=True)
    for band, values in make_synthetic_scene().items():
        (scene_dir / f"{L8_PRODUCT}_{band}.TIF").write_bytes(
            make_geotiff(values, deflate=True)
        )
    (scene_dir / f"{L8_PRODUCT}_MTL.txt").write_text(
        make_mtl_row(L8_PRODUCT)["file_text"]
    )
    base_row = dict(
        product_id="p",
        cloud_cover=5,
        wrs_path=183,
        wrs_row=29,
        listed_at=DEFAULT_TIMESTAMP,
    )
    products = {L8_PRODUCT: "2018-06-12", "gone": "2018-06-28"}
    tables = {
        "l8_index": [
            dict(base_row, download_url=f"s3://source/{p}", acquisition_date=day)
            for p, day in products.items()
        ],
        "landsat_index": [],
        "s2_index": [],
        "field_shapes": [
            (1, "sites", "F", None, box_wkt(15, 45, 15.01, 45.01)),
            (2, "points", None, None, "POINT(15.5 45.5)"),
        ],
        "countries": [("XA", "EU", box_wkt(10, 40, 20, 50))],
        "grid_cells": [("wrs", 183, 29, None, box_wkt(14, 44, 16, 46))],
        "published_granules": [
            ("/srv/maps/evi/201801/l818302920180101T000000.tif", date(2018, 1, 1))
        ],
    }
    for name, rows in tables.items():
        (tmp_path / "data" / f"{name}.parquet").mkdir(parents=True)
        pq.write_table(
            make_arrow_table(name, rows),
            tmp_path / "data" / f"{name}.parquet" / "rows.parquet",
        )
    main(
        f"list --store {tmp_path}/store --output {tmp_path}/data/store_objects.parquet".split()
    )
    return tmp_path


def test_scene_is_processed_end_to_end_and_not_reselected(spark, root):
    common_args = f"--data {root}/data --output {root}/out --sensor l8"

    def read_products(stage: str) -> list[str]:
        return [
            url.rpartition("/")[2]
            for (url,) in collect_sorted_rows(
                read_manifests(spark, f"{root}/out/lists", stage), "line_text"
            )
        ]

    main(f"select {common_args} {SELECTION_ARGS}".split())
    main(
        f"validate {common_args} {RUN_DAY_ARG} --from-store --mirror {root}/store".split()
    )
    assert (
        read_products("selected"),
        read_products("valid"),
        read_products("invalid"),
    ) == ([L8_PRODUCT, "gone"], [L8_PRODUCT], ["gone"])
    main(
        f"download {common_args} {RUN_DAY_ARG} --from-store --mirror {root}/store --landing {root}/store/landing".split()
    )
    catalogue_arg = f"--catalogue {root}/data/published_granules.parquet"
    main(
        f"process {common_args} {RUN_DAY_ARG} {catalogue_arg} --from-landing {root}/store/landing".split()
    )
    [granule] = (root / "out" / "granules" / "202203" / L8_PRODUCT).iterdir()
    assert granule.name.startswith("l818302920180612")
    finished_df = spark.read.parquet(f"{root}/out/finished")
    assert collect_sorted_rows(finished_df, "n_pixels", "n_masked") == [
        (5800, PLANTED_CLOUD + PLANTED_SHADOW)
    ]

    main(
        f"list --store {root}/store --prefixes landing archive --output {root}/later".split()
    )
    main(
        f"archive --listing {root}/later --store {root}/store --output {root}/out/archived".split()
    )
    assert len(list((root / "store" / "archive" / "l8" / L8_PRODUCT).iterdir())) == 11
    main(f"select {common_args} {SELECTION_ARGS}".split())
    assert read_products("selected") == ["gone"]


def test_daily_run_resumes_at_first_incomplete_stage(spark, root, monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    command = f"daily --data {root}/data --output {root}/out {SELECTION_ARGS}".split()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(daily, "plan_transfers", raise_interrupted)
        main(command)
    monkeypatch.setattr(daily, "select_for_sensors", raise_interrupted)
    monkeypatch.setattr(daily, "validate_scenes", raise_interrupted)
    main(command)
    counts_df = spark.read.parquet(f"{root}/out/counts")
    l8_counts = dict(
        collect_sorted_rows(counts_df.filter("sensor = 'l8'"), "stage", "n_scenes")
    )
    assert l8_counts == dict(selected=2, valid=1, invalid=1, planned=1)
    assert (
        collect_sorted_rows(counts_df.filter("sensor <> 'l8'"), "n_scenes")
        == [(0,)] * 8
    )
    assert spark.read.parquet(f"{root}/out/copy_plan").count() == 11


def test_daily_run_completes_after_interruption_in_every_stage(
    spark, root, monkeypatch
):
    csv_lines = ["a,b,c,d,e,f,g,h,i,j,k,l"] + [
        f"p,e,{day},5,L1,183,29,0,0,1,1,s3://source/{product}"
        for product, day in ((L8_PRODUCT, "2018-06-12"), ("lost", "2018-07-14"))
    ]
    (root / "index.csv.gz").write_bytes(gzip.compress("\n".join(csv_lines).encode()))
    command = f"""daily --data {root}/data --output {root}/out --start 2018-01-01 --end 2019-01-01 --continents SA
        --with-points --sensors l8 --index-csvs l8={root}/index.csv.gz --from-store --mirror {root}/store
        --deliver-to {root}/store --thresholds min_depth=5000"""
    interrupted_stages = []
    original_write_note = daily.storage.write_note

    def interrupt_once_per_stage(session, marker: str, text: str) -> None:
        stage = next(
            (name for name in ("fields", "zones") if f"/{name}/" in marker),
            marker.rpartition("/")[2],
        )
        if stage not in interrupted_stages:
            interrupted_stages.append(stage)
            raise InterruptedError
        original_write_note(session, marker, text)

    def read_stage_counts(run_day: str) -> dict:
        return dict(
            collect_sorted_rows(
                spark.read.parquet(f"{root}/out/counts/run_day={run_day}"),
                "stage",
                "n_scenes",
            )
        )

    monkeypatch.setattr(daily.storage, "write_note", interrupt_once_per_stage)
    for _ in range(7):
        with pytest.raises(InterruptedError):
            main(f"{command} {RUN_DAY_ARG}".split())
    main(f"{command} {RUN_DAY_ARG}".split())
    assert interrupted_stages == [
        "fields",
        "zones",
        "select",
        "validate",
        "download",
        "process",
        "archive",
    ]
    assert read_stage_counts("2022-03-15") == dict(
        selected=2, valid=1, invalid=1, quarantined=0, published=1, archived=1
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/out/finished"), "n_pixels", "n_masked"
    ) == [(5800, PLANTED_CLOUD)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{root}/out/archived"), "n_archived", "can_be_cleared"
    ) == [(11, True)]
    assert spark.read.parquet(f"{root}/data/published_granules.parquet").count() == 2

    main(f"{command} --run-day 2022-03-16".split())
    assert read_stage_counts("2022-03-16") == dict(
        selected=1, valid=0, invalid=1, quarantined=0, published=0, archived=0
    )
    assert [
        len([*(root / "out" / name).rglob("*.txt")]) for name in ("fields", "zones")
    ] == [1, 1]


def test_failed_copies_block_scene_and_leave_run_incomplete(spark, root, monkeypatch):
    command = f"""daily --data {root}/data --output {root}/out {SELECTION_ARGS} --sensors l8 --mirror {root}/store
        --deliver-to {root}/store --attempts 2 --retry-pause 0""".split()
    original_write_copy = copies._write_copy

    def run_with_copy_failure(bucket: str, expected_error: str) -> None:
        def failing_write_copy(source: str, target: str) -> tuple:
            if f"/{bucket}/" in target and target.endswith("_B1.TIF"):
                raise OSError("made-up fault")
            return original_write_copy(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            SystemExit, match=expected_error
        ):
            patch.setattr(copies, "_write_copy", failing_write_copy)
            main(command)

    def read_run_state() -> tuple:
        completed_stages = {
            marker.name
            for marker in (root / "out" / "progress" / "2022-03-15").glob("[a-z]*")
        }
        counts = dict(
            collect_sorted_rows(
                spark.read.parquet(f"{root}/out/counts"), "stage", "n_scenes"
            )
        )
        [archive_status] = collect_sorted_rows(
            spark.read.parquet(f"{root}/out/archived"),
            "n_archived",
            "n_lacking",
            "can_be_cleared",
        )
        stage_counts = [
            counts[stage] for stage in ("valid", "quarantined", "published", "archived")
        ]
        return completed_stages - {"select", "validate"}, stage_counts, archive_status

    run_with_copy_failure("landing", "1 files have not landed")
    assert (
        read_run_state() == (set(), [1, 0, 0, 0], (0, 11, False))
        and not (root / "out" / "granules").exists()
    )
    run_with_copy_failure("archive", "the archive lacks files of 1 scenes")
    assert read_run_state() == ({"download", "process"}, [1, 0, 1, 0], (10, 1, False))
    status_counts_df = (
        spark.read.parquet(f"{root}/out/downloads/attempts").groupBy("status").count()
    )
    assert dict(collect_sorted_rows(status_counts_df)) == dict(
        copied=11, failed=2, skipped=10
    )

    shutil.rmtree(root / "store" / "landing")
    main(command)
    assert read_run_state() == (
        {"download", "process", "archive"},
        [1, 0, 1, 1],
        (11, 0, True),
    )
    for path in (root / "store" / "source" / L8_PRODUCT).iterdir():
        assert (
            root / "store" / "archive" / "l8" / L8_PRODUCT / path.name
        ).read_bytes() == path.read_bytes()
    finished_df = spark.read.parquet(f"{root}/out/finished")
    assert collect_sorted_rows(finished_df, "n_pixels", "n_masked") == [
        (5800, PLANTED_CLOUD + PLANTED_SHADOW)
    ]
