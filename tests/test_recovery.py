"""Tests for retries from the copy log, partitioning files by size, and archive recovery after failed runs."""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import RUN_DAY, read_files, make_files, collect_sorted_rows, table
from verdance.cli import main
from verdance.operators.acquisition.transfers import source_files
from verdance.plans.recovery import ArchiveRecovery
from verdance.scaling.balance import repartition_by_size
from verdance.scaling.staging import get_num_partitions
from verdance.sources import copies
from verdance.sources.copies import REPLACE, RESUME, CopyLog, Retries
from verdance.sources.manifests import write_manifests
from verdance.sources.object_store import list_objects

IMMEDIATE_RETRIES = Retries(attempts=3, pause_seconds=0)
FILES_SCHEMA = "object_key string, size_bytes bigint"


def object_path_in(folder: Path):
    return F.concat(F.lit(f"{folder}/"), "object_key")


def snapshot_file_stats(root: Path) -> dict[str, tuple]:
    """Return each file's inode and modification time by relative path, for detecting rewrites."""
    files = (path for path in root.rglob("*") if path.is_file())
    return {
        str(path.relative_to(root)): (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in files
    }


def test_repartition_by_size_balances_skewed_file_sizes(spark):
    num_partitions = get_num_partitions(spark)
    sizes = [
        10**12,
        *[10**11] * num_partitions,
        *(10**9 // n for n in range(1, 2000)),
        None,
        0,
    ]
    files = table(
        spark, FILES_SCHEMA, [(f"file{n}", size) for n, size in enumerate(sizes)]
    )
    repartitioned_df = repartition_by_size(
        files, F.col("object_key"), F.col("size_bytes")
    )
    bytes_excluding_largest = F.sum("size_bytes") - F.max("size_bytes")
    partition_loads = collect_sorted_rows(
        repartitioned_df.groupBy(F.spark_partition_id()).agg(
            bytes_excluding_largest, F.count("*")
        )
    )
    assert (
        max(n_bytes or 0 for _, n_bytes, _ in partition_loads)
        <= 2 * sum(filter(None, sizes)) / num_partitions
    )
    assert (
        max(n_files for *_, n_files in partition_loads)
        <= 2 * len(sizes) / num_partitions + 1
    )
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(files)


def test_retries_only_failed_files_and_logs_every_attempt(spark, tmp_path):
    make_files(tmp_path, ["first/steady", "second/steady", "second/flaky"])
    files = table(spark, FILES_SCHEMA, [("steady", 1), ("flaky", 1), ("lost", 1)])
    source = F.when(
        F.col("attempt") == 1, object_path_in(tmp_path / "first")
    ).otherwise(object_path_in(tmp_path / "second"))
    log = CopyLog(spark, f"{tmp_path}/log", IMMEDIATE_RETRIES)
    outcomes = collect_sorted_rows(
        log.copy(files, source, object_path_in(tmp_path / "target")),
        "object_key",
        "attempt",
        "status",
    )
    assert outcomes == [
        ("flaky", 2, "copied"),
        ("lost", 3, "failed"),
        ("steady", 1, "copied"),
    ]
    assert read_files(tmp_path / "target") == {
        "flaky": "second/flaky",
        "steady": "first/steady",
    }
    errors = log.attempts().filter(F.col("error").contains("No such file"))
    assert collect_sorted_rows(errors, "object_key", "turn") == [
        ("flaky", 1),
        ("lost", 1),
        ("lost", 2),
        ("lost", 3),
    ]
    assert (
        collect_sorted_rows(
            log.copy(files.limit(0), source, object_path_in(tmp_path / "target"))
        )
        == []
    )


def test_resume_rewrites_only_missing_truncated_changed_or_corrupt_files(
    spark, tmp_path
):
    names = ["kept", "lost", "cut", "relisted", "unlogged", "wrong"]
    make_files(tmp_path, [f"source/{name}" for name in names])
    log = CopyLog(spark, f"{tmp_path}/log", IMMEDIATE_RETRIES)
    target = tmp_path / "target"
    log.copy(
        table(spark, FILES_SCHEMA, [(name, 1) for name in names[:4]]),
        object_path_in(tmp_path / "source"),
        object_path_in(target),
    )
    (target / "lost").unlink()
    (target / "cut").write_text("sou")
    (tmp_path / "source" / "relisted").write_text("delivered anew")
    # Simulate a valid copy from a run interrupted before logging, and a same-size corrupt copy from an older run.
    (target / "unlogged").write_text("source/unlogged")
    (target / "wrong").write_text("source/WRONG")
    stats_before = snapshot_file_stats(target)

    files = table(
        spark, FILES_SCHEMA, [(name, 1 + (name == "relisted")) for name in names]
    )
    outcomes = log.copy(
        files, object_path_in(tmp_path / "source"), object_path_in(target), RESUME
    )
    assert collect_sorted_rows(
        outcomes.filter("status <> 'copied'"), "object_key", "status"
    ) == [("kept", "skipped")]
    assert read_files(target) == read_files(tmp_path / "source")
    assert {
        name for name, _ in stats_before.items() & snapshot_file_stats(target).items()
    } == {"kept", "unlogged"}


def test_failed_copy_verification_leaves_target_unchanged(tmp_path, monkeypatch):
    make_files(tmp_path, ["source", "target"])
    original_create_file = copies.create_file

    @contextmanager
    def create_corrupt_file(uri: str, check):
        with original_create_file(uri, check) as stream:
            stream.write(b"made-up noise")
            yield stream

    monkeypatch.setattr(copies, "create_file", create_corrupt_file)
    status, *_, error = copies._copy_file(
        REPLACE, f"{tmp_path}/source", f"{tmp_path}/target", None
    )
    assert (
        status == "failed"
        and "differs" in error
        and read_files(tmp_path) == {"source": "source", "target": "target"}
    )


def test_recovery_finishes_only_when_every_scene_is_complete(spark, tmp_path):
    store = tmp_path / "store"
    make_files(
        store,
        [
            "b/p/intact",
            "b/p/landed",
            "b/p/stale",
            "b/p/skip.jpg",
            "b/q/new",
            "b/q/gone",
            "b/r/blocked",
        ],
    )
    make_files(
        store,
        [
            "archive/l8/p/intact",
            "archive/l8/p/stale",
            "archive/l8/p/only_here",
            "landing/l8/p/landed",
        ],
    )
    (store / "archive/l8/p/intact").write_text("b/p/intact")
    (store / "landing/l8/p/landed").write_text("b/p/landed")
    manifest_lines = table(
        spark,
        "manifest_lines",
        [(RUN_DAY, "l8", "valid", f"s3://b/{scene}") for scene in "pqr"],
    )
    objects = list_objects(spark, str(store))
    paths = dict(
        store_root=str(store), mirror_dir=str(store), report_dir=f"{tmp_path}/report"
    )
    recovery = ArchiveRecovery(
        sources=source_files(manifest_lines, objects),
        objects=objects,
        retries=Retries(2, 0),
        **paths,
    )
    columns = ("object_key", "status", "n_downloads", "n_uploads", "scene_complete")

    (store / "b/q/gone").unlink()
    (store / "archive/l8/r").write_text("a file in the way")
    assert collect_sorted_rows(recovery.run(), *columns) == [
        ("l8/p/intact", "intact", 0, 0, True),
        ("l8/p/landed", "repaired", 0, 1, True),
        ("l8/p/stale", "repaired", 1, 1, True),
        ("l8/q/gone", "download_failed", 2, 0, False),
        ("l8/q/new", "repaired", 1, 1, False),
        ("l8/r/blocked", "upload_failed", 1, 2, False),
    ]
    missing_df = spark.read.parquet(f"{tmp_path}/report/runs/000001/lacking").dropna()
    assert collect_sorted_rows(missing_df, "scene_folder", "source_path") == [
        ("q", "b/q/gone"),
        ("r", "b/r/blocked"),
    ]
    assert not recovery.is_finished()

    make_files(store, ["b/q/gone"])
    (store / "archive/l8/r").unlink()
    stats_before = snapshot_file_stats(store)
    rerun_outcomes = collect_sorted_rows(
        replace(recovery, retries=IMMEDIATE_RETRIES).run(), *columns
    )
    assert [row[2:] for row in rerun_outcomes[3:]] == [
        (3, 1, True),
        (1, 1, True),
        (1, 3, True),
    ] and recovery.is_finished()
    written_paths = {
        name for name, _ in snapshot_file_stats(store).items() - stats_before.items()
    }
    assert written_paths == {
        "landing/l8/q/gone",
        "archive/l8/q/gone",
        "archive/l8/r/blocked",
    }
    expected = {
        f"l8/{name}": text
        for name, text in read_files(store / "b").items()
        if "skip" not in name
    }
    assert read_files(store / "archive") == expected | {
        "l8/p/only_here": "archive/l8/p/only_here"
    }


def test_recover_command_fails_when_a_file_is_missing(spark, tmp_path):
    make_files(tmp_path / "store", ["b/p/here", "b/p/gone"])
    write_manifests(
        table(spark, "manifest_lines", [(RUN_DAY, "l7", "valid", "gs://b/p")]),
        f"{tmp_path}/out/lists",
    )
    main(f"list --store {tmp_path}/store --output {tmp_path}/listing".split())
    (tmp_path / "store/b/p/gone").unlink()
    store_args = f"--store {tmp_path}/store --mirror {tmp_path}/store"
    with pytest.raises(SystemExit, match="could not be copied"):
        main(
            f"recover --listing {tmp_path}/listing {store_args} --output {tmp_path}/out --attempts 1".split()
        )
    assert read_files(tmp_path / "store/archive") == {"l7/p/here": "b/p/here"}
