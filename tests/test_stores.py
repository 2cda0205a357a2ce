"""Tests for validating, listing, downloading and archiving scene folders."""

from __future__ import annotations

import hashlib
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    L7_PRODUCT,
    DEFAULT_TIMESTAMP,
    RUN_DAY,
    read_files,
    make_files,
    collect_sorted_rows,
    scene_file_paths,
    make_listing_rows,
    table,
)
from tests.counters import shuffled_rows
from verdance.cli import main
from verdance.functions.paths import url_to_folder, is_unsafe_path
from verdance.operators.acquisition.transfers import plan_transfers
from verdance.operators.acquisition.validation import (
    validate_cloud_cover_lines,
    validate_folders,
)
from verdance.plans.transfers import archive_scenes, download_scenes
from verdance.plans.validation import (
    read_run_listing,
    validate_from_store,
    validate_scenes,
)
from verdance.sensors import L7
from verdance.sources import object_store
from verdance.sources.copies import KEEP, Retries
from verdance.sources.manifests import read_manifests, write_manifests
from verdance.sources.object_store import PAGE_SIZE_SETTING, list_objects
from verdance.sources.task_files import create_file


def make_manifest_lines_df(spark, stage: str, *lines: tuple[str, str | None]):
    return table(
        spark,
        "manifest_lines",
        [(RUN_DAY, sensor, stage, text) for sensor, text in lines],
    )


def test_normalizes_urls_to_folders_and_flags_unsafe_paths(spark):
    cases = [
        (" gs://b/p//\r", "b/p", False),
        ("https://host.example/b/p/index.html", "b/p", False),
        ("s3://b/p/index.html/", "b/p/index.html", False),
        ("b/.../..p", "b/.../..p", False),
        ("GS://b/p", "GS://b/p", True),
        ("b/../p", "b/../p", True),
        ("b/.", "b/.", True),
        ("gs:///", None, None),
        (None, None, None),
    ]
    urls_df = table(spark, "url string", [case[:1] for case in cases]).withColumn(
        "folder", url_to_folder(F.col("url"))
    )
    assert set(
        collect_sorted_rows(
            urls_df.withColumn("unsafe", is_unsafe_path(F.col("folder")))
        )
    ) == set(cases)


def test_validates_cloud_cover_line_format(spark):
    expected_reasons = dict.fromkeys(
        ["u,12", "u, .5\r", ",3.", "u,-1e-2", "u,+INF", "u,nan"]
    )
    expected_reasons |= dict.fromkeys(
        ["u,", "u,4d", "u,7%", "u,½", 'u,"1"', "u,."], "not_numeric"
    )
    expected_reasons |= dict.fromkeys(["", "u", '"u,v",1'], "field_count")
    validation_df = validate_cloud_cover_lines(
        make_manifest_lines_df(
            spark,
            "rated",
            *(("l8", line) for line in expected_reasons),
            ("l8", None),
            ("l7", "u,12"),
        )
    )
    assert (
        dict(collect_sorted_rows(validation_df, "line_text", "reason"))
        == expected_reasons
    )
    assert set(collect_sorted_rows(validation_df, "sensor", "list_ok")) == {
        ("l7", True),
        ("l8", False),
    }


def test_validation_splits_folders_into_valid_and_invalid_manifests(spark, tmp_path):
    l8_files = scene_file_paths("l8", "p")
    legacy_files = [f"p_{band}.TIF" for band in L7.legacy_names] + [
        f"{L7_PRODUCT}_MTL.txt"
    ]
    scenes = {
        ("l8", "b/whole"): ([*l8_files, *l8_files, "p_B1.TIF.ovr", "p_B8.TIF"], None),
        ("l8", "b/swapped"): (
            [*l8_files[1:], "copy_B2.TIF", "p_B1.tif"],
            "missing_band",
        ),
        ("l8", "b/doubled"): ([*l8_files, "old/p_B2.TIF"], "repeated_band"),
        ("l8", "b/bare"): (l8_files[:-1], "no_metadata"),
        ("l8", "b/bare2"): (l8_files[:-1], "no_metadata"),
        ("l8", "b/who"): ([], "no_objects"),
        ("l7", f"b/deep/{L7_PRODUCT}"): (legacy_files, None),
        ("l7", "b/deep/renamed"): (legacy_files, "no_metadata"),
        ("sentinel", "b/s.SAFE"): (
            [*scene_file_paths("sentinel", "s")[:-1], "extra/INSPIRE.xml"],
            "no_metadata",
        ),
    }
    objects_df = table(
        spark,
        "store_objects",
        [
            row
            for key, (names, _) in scenes.items()
            for row in make_listing_rows(key[1], names)
        ],
    )
    url_variants = [
        (sensor, text)
        for sensor, folder in scenes
        for text in (f"gs://{folder}", f" {folder}/\r", "", None)
    ]
    write_manifests(
        make_manifest_lines_df(spark, "selected", *url_variants), str(tmp_path)
    )

    validation_df = validate_scenes(objects_df, str(tmp_path), run_day=RUN_DAY)
    assert collect_sorted_rows(validation_df, "sensor", "folder", "reason") == sorted(
        (*key, reason) for key, (_, reason) in scenes.items()
    )
    assert collect_sorted_rows(
        validation_df.filter("folder = 'b/swapped'"), "n_band_files", "missing_bands"
    ) == [(10, "B1")]

    def read_manifest_folders(stage: str) -> list[tuple]:
        return collect_sorted_rows(
            read_manifests(spark, str(tmp_path), stage).select(
                "sensor", url_to_folder(F.col("line_text"))
            )
        )

    assert sorted(
        read_manifest_folders("valid") + read_manifest_folders("invalid")
    ) == sorted(scenes)
    validate_scenes(objects_df.limit(0), str(tmp_path), "l8", RUN_DAY)
    assert read_manifest_folders("valid") == [("l7", f"b/deep/{L7_PRODUCT}")]
    with pytest.raises(ValueError, match="unknown sensor"):
        validate_scenes(objects_df, str(tmp_path), "modis", RUN_DAY)


def test_validate_from_store_lists_only_manifest_folders(spark, tmp_path, monkeypatch):
    store_dir = tmp_path / "store"
    log_path = tmp_path / "opened"
    original_list_children = object_store._children
    paths = [
        f"b/{folder}/{name}"
        for folder in ("p", "p/inner", "p_bak", "other")
        for name in scene_file_paths("l8", "p")
    ]
    make_files(store_dir, paths)

    def list_children_with_logging(root: str, folder: str):
        with open(log_path, "a") as stream:
            print(folder, file=stream)
        return original_list_children(root, folder)

    def run_validation(*folders: str) -> list[tuple]:
        write_manifests(
            make_manifest_lines_df(
                spark, "selected", *(("l8", f"s3://{name}") for name in folders)
            ),
            f"{tmp_path}/lists",
        )
        validation_df = validate_from_store(
            spark,
            f"{tmp_path}/lists",
            f"{tmp_path}/listing",
            "l8",
            RUN_DAY,
            str(store_dir),
        )
        return collect_sorted_rows(validation_df, "folder", "n_files", "reason")

    monkeypatch.setattr(object_store, "_children", list_children_with_logging)
    missing_folders = ["b/P", "b/absent", "b/other/p_B1.TIF", "b/p*", "b/" + "x" * 300]
    folder_results = [
        ("b/p", 22, "repeated_band"),
        ("b/p/inner", 11, None),
        ("b/p/../other", 0, "no_objects"),
    ]
    expected = sorted(
        folder_results + [(folder, 0, "no_objects") for folder in missing_folders]
    )
    assert (
        run_validation("b/p", "b/p/", "b/p/inner", "b/p/../other", *missing_folders)
        == expected
    )
    assert sorted(log_path.read_text().split()) == sorted(
        ["b/p", "b/p/inner", *missing_folders]
    )
    assert read_run_listing(spark, f"{tmp_path}/listing", "l8", RUN_DAY).count() == 22
    assert run_validation("b/absent") == [("b/absent", 0, "no_objects")]
    assert read_run_listing(spark, f"{tmp_path}/listing", "l8", RUN_DAY).count() == 0

    (store_dir / "b" / "loop").symlink_to("loop")
    with pytest.raises(Exception, match="symbolic links"):
        run_validation("b/loop")


def test_validate_from_store_shuffles_listing_only_for_write(spark, tmp_path):
    names = [*scene_file_paths("l8", "p"), *(f"extra{n}" for n in range(189))]
    make_files(tmp_path / "store", [f"b/p/{name}" for name in names])
    manifests_dir = f"{tmp_path}/lists"
    listing_dir = f"{tmp_path}/listing"
    write_manifests(
        make_manifest_lines_df(
            spark, "selected", ("l8", "s3://b/p"), ("l7", "gs://b/p"), ("l8", "b/p/")
        ),
        manifests_dir,
    )
    with shuffled_rows(spark) as shuffle_row_counts:
        validation_df = validate_from_store(
            spark, manifests_dir, listing_dir, mirror_dir=f"{tmp_path}/store"
        )
    assert collect_sorted_rows(validation_df, "sensor", "n_files", "reason") == [
        ("l7", 200, "missing_band"),
        ("l8", 200, None),
    ]
    assert sum(count >= len(names) for count in shuffle_row_counts) == 1


def test_validate_folders_avoids_object_hash_aggregate(spark, capsys):
    *band_files, metadata_file = scene_file_paths("l8", "p")
    listing_rows = (
        make_listing_rows("b/p", [*band_files, metadata_file]) * 2
        + make_listing_rows("b/bare", band_files)
        + make_listing_rows("b/other", ["notes"], size=None)
    )
    listing_rows += [
        ("b", None, 1, DEFAULT_TIMESTAMP),
        (None, f"p/{band_files[0]}", 1, DEFAULT_TIMESTAMP),
    ]
    manifest_df = make_manifest_lines_df(
        spark,
        "selected",
        *(("l8", line) for line in ("b/p", "b/p", "b/bare", "b/other", "b/no", None)),
    )
    validation_df = validate_folders(
        manifest_df, table(spark, "store_objects", listing_rows)
    )
    assert collect_sorted_rows(
        validation_df, "folder", "n_files", "n_bytes", "reason"
    ) == [
        ("b/bare", 10, 100, "no_metadata"),
        ("b/no", 0, 0, "no_objects"),
        ("b/other", 1, 0, "missing_band"),
        ("b/p", 11, 110, None),
    ]
    validation_df.explain()
    assert "ObjectHashAggregate" not in capsys.readouterr().out


def test_plan_transfers_copies_existing_files_when_overwriting(spark):
    listing_rows = make_listing_rows(
        "b/p", ["a.TIF", "b.TIF", "c.jpg", "c.Jpg", "../d", "x/a.TIF"]
    )
    listing_rows += make_listing_rows("landing/l8/p", ["a.TIF", "b.TIF.000"])
    manifest_df = make_manifest_lines_df(spark, "valid", ("l8", "b/p"))
    objects_df = table(spark, "store_objects", listing_rows)
    assert collect_sorted_rows(
        plan_transfers(manifest_df, objects_df),
        "source_path",
        "plan_action",
        "flat_clash",
    ) == [
        ("b/p/../d", "reject", False),
        ("b/p/a.TIF", "skip", True),
        ("b/p/b.TIF", "copy", False),
        ("b/p/c.Jpg", "copy", False),
        ("b/p/x/a.TIF", "copy", True),
    ]
    assert collect_sorted_rows(
        plan_transfers(manifest_df, objects_df, overwrite=True), "plan_action"
    ) == [("copy",)] * 4 + [("reject",)]


def test_list_objects_finds_all_files_in_wide_and_deep_tree(spark, tmp_path):
    edge_case_paths = [
        "a/_hidden/.file.txt",
        "a/№ 2%20+:*.txt",
        "b/" + "deep/" * 80 + "file.txt",
        "a_bak/file.txt.gz",
    ]
    paths = [*edge_case_paths, *(f"a/{n // 10}/{n % 10}/file.TIF" for n in range(200))]
    make_files(tmp_path, paths)
    (tmp_path / "a" / "empty").mkdir()

    def collect_listing(**options) -> list[tuple]:
        objects_df = list_objects(spark, str(tmp_path), **options)
        return collect_sorted_rows(
            objects_df.select(
                F.concat_ws("/", "bucket_name", "object_key"), "size_bytes"
            )
        )

    assert collect_listing() == sorted((path, len(path.encode())) for path in paths)
    assert [
        row[0]
        for row in collect_listing(
            prefixes=["a/", "a/_hidden", "absent"], include="txt"
        )
    ] == edge_case_paths[:2]
    assert [
        row[0] for row in collect_listing(include=r"\.txt", exclude=r"\.gz$")
    ] == edge_case_paths[:3]
    with pytest.raises(Exception, match="FileNotFoundError"):
        list_objects(spark, f"{tmp_path}/absent")


def test_list_objects_paginates_large_folder_and_stats_files_in_parallel(
    spark, tmp_path, setting
):
    paths = [
        *(f"b/flat/{n}" for n in range(500)),
        *(f"b/flat/inner{n}/file" for n in range(30)),
    ]
    make_files(tmp_path, paths)
    initial_batch = pa.record_batch(
        dict(root=[f"{tmp_path}/"], path=["b/flat"], kind=["folder"])
    )
    pages = list(object_store._walk(64, 20, iter([initial_batch])))
    assert (
        max(map(len, pages)) == 20
        and sum(page["kind"].to_pylist().count("name") for page in pages) == 510
    )

    setting(PAGE_SIZE_SETTING, 20)
    objects_df = list_objects(spark, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    assert collect_sorted_rows(objects_df, "object_key", "size_bytes") == sorted(
        (path[2:], len(path)) for path in paths
    )
    assert (
        max(
            count
            for _, count in collect_sorted_rows(objects_df.groupBy("task").count())
        )
        < len(paths) / 4
    )


def test_copy_command_preserves_or_flattens_subfolders(spark, tmp_path):
    make_files(
        tmp_path / "store", ["b/p/a.txt", "b/p/p/a.txt", "b/p/c.gz", "b/p_bak/d.txt"]
    )
    base_command = f"copy --store {tmp_path}/store --folder b/p/ --exclude gz$ --output"
    main(f"{base_command} {tmp_path}/tree".split())
    main(f"{base_command} {tmp_path}/flat --flatten".split())
    assert read_files(tmp_path / "tree") == {
        "a.txt": "b/p/a.txt",
        "p/a.txt": "b/p/p/a.txt",
    }
    assert read_files(tmp_path / "flat") == {"a.txt": "b/p/p/a.txt"}


def test_download_overwrites_tolerates_failures_and_is_idempotent(spark, tmp_path):
    paths = ["b/p/a.TIF", "b/p/sub/b.gz", "b/p/skip.ovr", "c/p/a.TIF"]
    make_files(tmp_path / "mirror", paths)
    make_files(tmp_path / "landing", ["l8/p/a.TIF"])
    objects_df = table(
        spark,
        "store_objects",
        [
            (*path.split("/", 1), 1, DEFAULT_TIMESTAMP)
            for path in [*paths, "b/p/lost", "b/p/../up"]
        ],
    )
    write_manifests(
        make_manifest_lines_df(
            spark,
            "valid",
            ("l8", "b/p"),
            ("l8", "c/p"),
            ("l8", "b/empty"),
            ("l7", "b/p"),
        ),
        f"{tmp_path}/lists",
    )
    job_dirs = [f"{tmp_path}/{name}" for name in ("lists", "landing", "report")]
    for _ in range(2):
        status_df = download_scenes(
            objects_df,
            *job_dirs,
            "l8",
            RUN_DAY,
            f"{tmp_path}/mirror",
            retries=Retries(2, 0),
        )
        assert read_files(tmp_path / "landing") == {
            "l8/p/a.TIF": "c/p/a.TIF",
            "l8/p/sub/b.gz": "b/p/sub/b.gz",
        }
    digests = {path: hashlib.sha256(path.encode()).hexdigest() for path in paths}
    assert collect_sorted_rows(status_df, "source_path", "status", "sha256") == [
        ("b/p/../up", "rejected", None),
        ("b/p/a.TIF", "copied", digests["c/p/a.TIF"]),
        ("b/p/lost", "failed", None),
        ("b/p/sub/b.gz", "copied", digests["b/p/sub/b.gz"]),
        ("c/p/a.TIF", "copied", digests["c/p/a.TIF"]),
    ]
    assert spark.read.parquet(f"{tmp_path}/report/objects").count() == 5
    scene_report_df = spark.read.parquet(f"{tmp_path}/report/scenes")
    assert collect_sorted_rows(
        scene_report_df, "sensor", "n_expected", "n_landed", "n_complete"
    ) == [("l8", 2, 1, 0)]


def test_resumed_flattened_download_skips_existing_files(spark, tmp_path):
    paths = ["b/p/a.TIF", "b/p/sub/b.TIF"]
    make_files(tmp_path / "mirror", paths)
    make_files(tmp_path / "landing", ["l7/a.TIF"])
    write_manifests(
        make_manifest_lines_df(spark, "valid", ("l7", "gs://b/p")), f"{tmp_path}/lists"
    )
    objects_df = table(
        spark,
        "store_objects",
        [(*path.split("/", 1), 1, DEFAULT_TIMESTAMP) for path in paths],
    )
    job_dirs = [f"{tmp_path}/{name}" for name in ("lists", "landing", "report")]
    status_df = download_scenes(
        objects_df,
        *job_dirs,
        mirror_dir=f"{tmp_path}/mirror",
        existing=KEEP,
        flatten=True,
    )
    assert collect_sorted_rows(status_df, "destination", "status") == [
        ("l7/a.TIF", "skipped"),
        ("l7/b.TIF", "copied"),
    ]
    assert read_files(tmp_path / "landing") == {
        "l7/a.TIF": "l7/a.TIF",
        "l7/b.TIF": "b/p/sub/b.TIF",
    }


def test_interrupted_write_preserves_original_and_leaves_no_temp_files(tmp_path):
    make_files(tmp_path, ["old"])
    with pytest.raises(InterruptedError), create_file(
        f"file://{tmp_path}/old"
    ) as stream:
        stream.write(b"half")
        raise InterruptedError
    assert read_files(tmp_path) == {"old": "old"}


def test_archive_sync_is_idempotent(spark, tmp_path):
    landing_rows = make_listing_rows(
        "landing/l8/p", ["new", "resized", "newer", "same", "cloud.img"]
    )
    archive_rows = make_listing_rows(
        "archive/l8/p", ["resized"], size=9
    ) + make_listing_rows("archive/l8/p", ["same", "only_here"])
    archive_rows += make_listing_rows(
        "archive/l8/p", ["newer"], modified=DEFAULT_TIMESTAMP - timedelta(seconds=1)
    )
    make_files(
        tmp_path / "store",
        [f"{bucket}/{key}" for bucket, key, *_ in landing_rows + archive_rows],
    )

    first_sync_df = archive_scenes(
        table(spark, "store_objects", landing_rows + archive_rows),
        f"{tmp_path}/store",
        f"{tmp_path}/first",
    )
    assert dict(collect_sorted_rows(first_sync_df, "sync_action", "status")) == dict(
        new="copied", resized="copied", newer="copied", skip="skipped"
    )
    source_buckets = {
        Path(path).name: text.split("/")[0]
        for path, text in read_files(tmp_path / "store" / "archive").items()
    }
    assert source_buckets == dict(
        new="landing",
        resized="landing",
        newer="landing",
        same="archive",
        only_here="archive",
    )

    listing_df = table(spark, "store_objects", landing_rows).union(
        spark.read.parquet(f"{tmp_path}/first/listing")
    )
    assert (
        collect_sorted_rows(
            archive_scenes(listing_df, f"{tmp_path}/store", f"{tmp_path}/second"),
            "status",
        )
        == [("skipped",)] * 4
    )
