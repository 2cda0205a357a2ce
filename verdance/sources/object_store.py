"""Distributed listing of object stores of any size or directory structure."""

from __future__ import annotations

import errno
import os
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.functions.paths import (
    drop_leading_segments,
    is_unsafe_path,
    leading_segments,
    segment_at,
    segment_count,
)
from verdance.scaling.staging import materialize_and_measure, repartition_by_keys
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.task_files import resolve_filesystem

PAGE_SIZE_SETTING = "spark.verdance.listingPage"
DEFAULT_PAGE_SIZE = 10_000

_FIRST_FOLDER_BUDGET = 64
_BUDGET_GROWTH = 32
_LAST_FOLDER_BUDGET = 16_384

# Entry kinds. A _NAME entry has had no stat call yet, so it may be either a file or a folder.
_FILE, _FOLDER, _NAME = "file", "folder", "name"
_ENTRY_DDL = "root string, path string, kind string, size_bytes bigint, modified_at timestamp_ntz"
_ENTRY_TYPE = pa.struct(
    dict(
        root=pa.string(),
        path=pa.string(),
        kind=pa.string(),
        size_bytes=pa.int64(),
        modified_at=pa.timestamp("us"),
    )
)


def list_objects(
    spark: SparkSession,
    root: str,
    prefixes: Sequence[str] = ("",),
    include: str | None = None,
    exclude: str | None = None,
) -> DataFrame:
    """List every file under the prefixes as ``bucket_name``, ``object_key``, ``size_bytes`` and ``modified_at``.

    ``root`` is a folder whose subfolders are the buckets, or a bare scheme such as ``s3://``. A prefix is a bucket
    or a folder within one. Each task lists a limited number of folders and returns the rest to be repartitioned, so
    deep or skewed trees are balanced across executors. A missing prefix yields no rows; a storage error fails
    the job.

    Entries are returned to Spark in pages of ``spark.verdance.listingPage``. On a mounted file system, directory
    listings are also streamed, and stat calls for entries beyond the first page are distributed across tasks.
    """
    start_paths = F.lit([prefix.strip("/") for prefix in prefixes]).cast(
        "array<string>"
    )
    folders_df = spark.range(1).select(F.explode(start_paths).alias("folder"))
    return filter_objects(
        list_objects_in_folders(folders_df, F.lit(resolve_uri_prefix(spark, root))),
        include,
        exclude,
    )


def list_objects_in_folders(folders_df: DataFrame, root: Column) -> DataFrame:
    """Like :func:`list_objects`, but list only the paths in the ``folder`` column of a DataFrame of any size.

    ``root`` is the URI prefix prepended to each folder. Files under overlapping folders are listed once. A path
    that is unsafe or points to a file yields no rows.
    """
    path = F.col("path")
    is_file = F.col("kind") == _FILE
    page_size = int(
        folders_df.sparkSession.conf.get(PAGE_SIZE_SETTING, str(DEFAULT_PAGE_SIZE))
    )
    safe_folders_df = folders_df.select(
        root.alias("root"), F.col("folder").alias("path")
    ).filter((path == "") | ~is_unsafe_path(path))
    frontier_df = _drop_nested_folders(safe_folders_df).withColumn(
        "kind", F.lit(_FOLDER)
    )
    file_dfs = []
    folder_budget = _FIRST_FOLDER_BUDGET
    has_pending = True
    while has_pending:
        listing_df = (
            repartition_by_keys(frontier_df, "path")
            .distinct()
            .mapInArrow(partial(_walk, folder_budget, page_size), _ENTRY_DDL)
        )
        entries_df, metrics = materialize_and_measure(
            listing_df, n_open=F.count_if(~is_file)
        )
        file_dfs.append(entries_df.filter(is_file))
        frontier_df = entries_df.filter(~is_file).select("root", "path", "kind")
        has_pending = metrics["n_open"] > 0
        folder_budget = min(folder_budget * _BUDGET_GROWTH, _LAST_FOLDER_BUDGET)
    objects_df = reduce(DataFrame.union, file_dfs).select(
        segment_at(path, 0).alias("bucket_name"),
        drop_leading_segments(path, 1).alias("object_key"),
        "size_bytes",
        "modified_at",
    )
    return objects_df.filter(F.col("object_key").isNotNull())


def filter_objects(
    objects: DataFrame, include: str | None = None, exclude: str | None = None
) -> DataFrame:
    """Keep objects whose key contains a match for the ``include`` regex and none for ``exclude``."""
    key = F.col("object_key")
    if include is not None:
        objects = objects.filter(key.rlike(include))
    return objects if exclude is None else objects.filter(~key.rlike(exclude))


def _drop_nested_folders(folders_df: DataFrame) -> DataFrame:
    """Drop folders that are nested under another folder in the input."""
    path = F.col("path")
    depths_df = folders_df.filter(path != "").withColumn(
        "depth", F.explode(F.sequence(F.lit(0), segment_count(path) - 1))
    )
    ancestors_df = depths_df.select(
        "root",
        path.alias("inner"),
        leading_segments(path, F.col("depth")).alias("path"),
    )
    nested_df = ancestors_df.join(folders_df, ["root", "path"], "left_semi").select(
        "root", F.col("inner").alias("path")
    )
    return folders_df.join(nested_df, ["root", "path"], "left_anti")


def _walk(
    folder_budget: int, page: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    starts = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in ("root", "path", "kind")))
    )
    entries = _entries(starts, folder_budget, page)
    while page_entries := list(islice(entries, page)):
        yield pa.RecordBatch.from_struct_array(pa.array(page_entries, _ENTRY_TYPE))


def _entries(
    starts: Iterable[tuple[str, str, str]], folder_budget: int, page: int
) -> Iterator[tuple]:
    """List up to ``folder_budget`` folders breadth-first, yielding files, unvisited folders and unresolved names."""
    for root, start_path, kind in starts:
        listings = deque(
            [
                [
                    (
                        start_path,
                        (
                            fs.FileInfo(start_path, fs.FileType.Directory)
                            if kind == _FOLDER
                            else None
                        ),
                    )
                ]
            ]
        )
        while listings:
            for index, (path, info) in enumerate(listings.popleft()):
                if info is None and index < page:
                    filesystem, fs_path = resolve_filesystem(root + path)
                    info = filesystem.get_file_info(fs_path)
                if info is None:
                    yield root, path, _NAME, None, None
                elif info.type == fs.FileType.Directory and folder_budget > 0:
                    folder_budget -= 1
                    listings.append(_children(root, path))
                elif info.type == fs.FileType.Directory:
                    yield root, path, _FOLDER, None, None
                elif info.type != fs.FileType.NotFound:
                    yield root, path, _FILE, info.size or 0, info.mtime_ns and info.mtime_ns // 1000


def _children(root: str, folder: str) -> Iterator[tuple[str, fs.FileInfo | None]]:
    """Yield the path of each entry in a folder, with its ``FileInfo`` if the listing already includes it."""
    if "\0" in folder:
        return
    (filesystem, fs_path), prefix = resolve_filesystem(root + folder), (
        f"{folder}/" if folder else ""
    )
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(fs_path) as children:
                yield from ((prefix + child.name, None) for child in children)
        else:
            infos = filesystem.get_file_info(
                fs.FileSelector(fs_path, allow_not_found=bool(folder))
            )
            yield from ((prefix + info.base_name, info) for info in infos)
    except OSError as error:
        if not folder or error.errno not in (
            errno.ENOENT,
            errno.ENOTDIR,
            errno.ENAMETOOLONG,
        ):
            raise
