"""Write files from byte chunks distributed across the rows of a DataFrame."""

from __future__ import annotations

import os
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain, groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from verdance.scaling.staging import (
    materialize,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sources import storage
from verdance.sources.task_files import (
    TEMP_SUFFIX,
    create_file,
    file_size,
    resolve_filesystem,
    open_file,
)

PART_BYTES_SETTING = "spark.verdance.filePartBytes"
DEFAULT_PART_BYTES = 64 * 1024 * 1024

_PART_DDL = (
    "uri string, file_bytes bigint, offset bigint, n_bytes bigint, checksum bigint"
)
_MAX_CONCURRENT_CONCATS = 32


def write_file_chunks(
    chunks_df: DataFrame, store_uri: str, *, in_order: bool = False
) -> None:
    """Write each row's ``data`` at its ``offset`` in the file ``uri``. Chunks must cover all ``file_bytes`` bytes.

    All files must be in the same store as ``store_uri``. Files larger than ``spark.verdance.filePartBytes`` are
    written by multiple tasks in parallel: in place on a mounted file system, or as separate part files if the store
    can concatenate them without copying data. Each part's checksum is then verified against the assembled file.
    Other stores use one output stream per file, written chunk by chunk. Set ``in_order`` to skip the shuffle when
    each file's chunks are already consecutive and sorted within one partition.

    A file is renamed to its final path only once complete, and task retries are idempotent. A missing, truncated or
    corrupt file fails the job.
    """
    spark = chunks_df.sparkSession
    write_id = uuid.uuid4().hex
    is_mounted = store_uri.startswith("file:")
    part_bytes = int(spark.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES)))
    is_multipart = F.lit(is_mounted or storage.can_concatenate(spark, store_uri)) & (
        F.col("file_bytes") > part_bytes
    )
    part_index = F.when(is_multipart, F.floor(F.col("offset") / part_bytes)).alias(
        "part"
    )
    partitioned_df = chunks_df.select("uri", "file_bytes", part_index, "offset", "data")
    if not in_order:
        partitioned_df = repartition_by_keys(
            partitioned_df, "uri", "part"
        ).sortWithinPartitions("uri", "offset")
    written_df = partitioned_df.mapInArrow(
        partial(_write_parts, write_id, is_mounted), _PART_DDL
    )
    parts_df, metrics = materialize_and_measure(
        written_df, as_dealt=True, n_parts=F.count("*")
    )
    if not metrics["n_parts"]:
        return
    part_offsets = F.sort_array(
        F.collect_list(F.when(~F.lit(is_mounted), F.col("offset")))
    ).alias("part_files")
    files_df = parts_df.groupBy("uri", "file_bytes").agg(
        F.sum("n_bytes").alias("n_bytes"), part_offsets
    )
    if not is_mounted:
        _concatenate_parts(files_df, write_id)
    materialize(
        parts_df.mapInArrow(partial(_verify_part_checksums, write_id), _PART_DDL)
    )
    materialize(files_df.mapInArrow(partial(_commit_files, write_id), files_df.schema))


def _write_parts(
    write_id: str, is_mounted: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write single-part files and the parts of multipart files, yielding metadata for the latter."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (uri, file_bytes, part_index), chunks in groupby(
        rows, key=lambda row: (row["uri"], row["file_bytes"], row["part"])
    ):
        if part_index is None:
            with create_file(uri) as stream:
                _check_file_size(
                    uri,
                    sum(stream.write(chunk["data"]) for chunk in chunks),
                    file_bytes,
                )
            continue
        first_chunk = next(chunks)
        n_bytes = 0
        checksum = 0
        with (_open_in_place if is_mounted else _open_part)(
            uri, write_id, first_chunk["offset"]
        ) as stream:
            for chunk in chain([first_chunk], chunks):
                n_bytes += stream.write(chunk["data"])
                checksum = zlib.crc32(chunk["data"], checksum)
        part_metadata = dict(
            offset=first_chunk["offset"], n_bytes=n_bytes, checksum=checksum
        )
        yield pa.RecordBatch.from_pylist(
            [dict(uri=uri, file_bytes=file_bytes, **part_metadata)]
        )


def _open_in_place(uri: str, write_id: str, offset: int) -> BinaryIO:
    path = resolve_filesystem(_temp_path(uri, write_id))[1]
    os.makedirs(posixpath.dirname(path), exist_ok=True)
    stream = open(os.open(path, os.O_WRONLY | os.O_CREAT, 0o666), "wb")
    stream.seek(offset)
    return stream


def _open_part(
    uri: str, write_id: str, offset: int
) -> AbstractContextManager[pa.NativeFile]:
    return create_file(_temp_path(uri, write_id, offset))


def _concatenate_parts(files_df: DataFrame, write_id: str) -> None:
    """Send one concatenation request per file from the driver, since tasks cannot access Hadoop connectors."""

    def concatenate_file(file: Row) -> None:
        part_uris = [
            _temp_path(file.uri, write_id, offset) for offset in file.part_files
        ]
        storage.concatenate(
            files_df.sparkSession, part_uris, _temp_path(file.uri, write_id)
        )

    rows = files_df.toLocalIterator()
    with ThreadPoolExecutor(_MAX_CONCURRENT_CONCATS) as pool:
        while batch := list(islice(rows, _MAX_CONCURRENT_CONCATS)):
            list(pool.map(concatenate_file, batch))


def _verify_part_checksums(
    write_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in batch.to_pylist():
            with open_file(_temp_path(part["uri"], write_id)) as file:
                if (
                    zlib.crc32(file.read_at(part["n_bytes"], part["offset"]))
                    != part["checksum"]
                ):
                    raise OSError(
                        f"{part['uri']} doesn't hold what was written at offset {part['offset']}"
                    )
        yield batch


def _commit_files(
    write_id: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename each assembled file to its final path and delete the part files this write created for it."""
    for batch in batches:
        for file in batch.to_pylist():
            uri, (filesystem, path) = file["uri"], resolve_filesystem(file["uri"])
            _check_file_size(uri, file["n_bytes"], file["file_bytes"])
            # An earlier attempt of this task may have renamed the file already.
            if file_size(_temp_path(uri, write_id)) is not None:
                filesystem.move(_temp_path(path, write_id), path)
            _check_file_size(uri, file_size(uri), file["file_bytes"])
            for offset in file["part_files"]:
                if file_size(_temp_path(uri, write_id, offset)) is not None:
                    filesystem.delete_file(_temp_path(path, write_id, offset))
        yield batch


def _check_file_size(uri: str, n_bytes: int | None, file_bytes: int) -> None:
    if n_bytes != file_bytes:
        raise OSError(f"{uri} has {n_bytes} bytes instead of {file_bytes}")


def _temp_path(path: str, write_id: str, offset: int | None = None) -> str:
    """Return the hidden temporary path for a file, or for its part starting at ``offset``."""
    folder, name = posixpath.split(path)
    return f"{folder}/.{name}.{write_id}{'' if offset is None else f'.{offset}'}{TEMP_SUFFIX}"
