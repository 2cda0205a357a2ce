"""Read ZIP-packaged web archives (WACZ) in place, without extracting them.

Reading has three stages, each repartitioned separately: list the members from each package's ZIP directory, parse the
index members into entries, and fetch the records by byte range. A single large package is therefore read by all
executors, and filtering the index limits I/O to the matching records::

    entries = read_index_entries(read_package_manifest(spark, folder))
    read_records(entries.where("url LIKE '%/de/%'"))
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from verdance.llm.columns import unique_column_name
from verdance.llm.kernels.index_pieces import (
    ARCHIVES,
    read_split_lines,
    plan_index_splits,
)
from verdance.llm.kernels.warc_records import decode_record, payload_digest
from verdance.llm.kernels.zip_layout import STORED, ZipMember, list_members
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize, repartition_by_keys
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.task_files import open_file

RESPONSE, REVISIT = "response", "revisit"
MANIFEST = "packages"
PAGE_ID_HEADER = "WARC-Page-ID"
INDEX_PIECE_BYTES = 16 * 1024 * 1024

_MAX_REQUEST_BYTES = 2 * 1024 * 1024
_MAX_GAP_BYTES = 16 * 1024
_BASE32_SHA1_LENGTH = 32

_MEMBER_SCHEMA = pa.schema(
    {
        **dict.fromkeys(["uri", "name"], pa.string()),
        **dict.fromkeys(ZipMember._fields[1:], pa.int64()),
        "index_pieces": pa.list_(
            pa.struct(dict.fromkeys(["first", "stop"], pa.int64()))
        ),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "start": pa.int64(),
        **dict.fromkeys(
            ["record_id", "record_type", "page_id", "url", "date", "refers_to_record"],
            pa.string(),
        ),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)


def read_package_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``uri`` and ``n_records`` of each package that the writer committed to ``folder``."""
    root = resolve_uri_prefix(spark, folder)
    manifest = spark.read.schema("name string, n_records bigint").parquet(
        root + MANIFEST
    )
    return manifest.select(F.concat(F.lit(root), "name").alias("uri"), "n_records")


def list_package_members(
    packages: DataFrame, piece_bytes: int = INDEX_PIECE_BYTES
) -> DataFrame:
    """List the ``name``, compression ``method`` and byte range of every ZIP member in each package ``uri``.

    Members used to locate records also have ``index_pieces``: splits of about ``piece_bytes``, one per task.

    Duplicate URIs are read once and null URIs are skipped. An unreadable ZIP directory fails the job, because there
    would be no way to tell which records are missing.
    """

    def read_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
            with _open_package(uri) as file:
                members = list(list_members(file.read_at, file.size()))
                splits = plan_index_splits(file.read_at, members, piece_bytes)
            rows = [
                dict(member._asdict(), uri=uri, index_pieces=splits.get(member))
                for member in members
            ]
            yield pa.RecordBatch.from_pylist(rows, _MEMBER_SCHEMA)

    return (
        repartition_by_keys(packages.select("uri").dropna(), "uri")
        .distinct()
        .mapInArrow(read_members, from_arrow_schema(_MEMBER_SCHEMA))
    )


def read_index_entries(
    packages: DataFrame, piece_bytes: int = INDEX_PIECE_BYTES
) -> DataFrame:
    """Return each indexed record's ``url``, ``mime`` and ``digest``, and its ``start`` and ``length`` within ``uri``.

    Indexes may be stored, deflated or gzipped. An index larger than ``piece_bytes`` is split across tasks by byte
    range if it is plain text, or block-gzipped with a summary. Otherwise one task decompresses it and the lines are
    repartitioned for parsing. If a package has no index, its archives are scanned once instead, which lists every
    record but without ``mime``.

    The job fails on a truncated index, or on a line that does not point inside an archive member stored without ZIP
    compression, since only those members support range reads.
    """
    max_split_bytes = F.max(
        F.array_max(
            F.transform("index_pieces", lambda split: split["stop"] - split["first"])
        )
    )
    members = LookupTable(
        list_package_members(packages, piece_bytes),
        ["uri", "name"],
        longest=F.coalesce(max_split_bytes, F.lit(0)),
    )
    splits = members.table.select("uri", *ZipMember._fields, F.inline("index_pieces"))
    lines = repartition_by_keys(splits, "uri", "name", "first").mapInArrow(
        _read_index_lines, "uri string, line binary"
    )
    if members.facts["longest"] > 2 * piece_bytes:
        lines = repartition_by_keys(lines, "uri", "line")
    line = F.col("line").cast("string")
    # Parse offset and length as strings, because some tools quote numbers.
    entry_schema = "url string, mime string, digest string, filename string, offset string, length string"
    entries = (
        lines.where(line.rlike(r"\A[^!\s]"))
        .withColumn("entry", F.from_json(F.get(F.split(line, " ", 3), 2), entry_schema))
        .withColumn("name", F.concat(F.lit(ARCHIVES), "entry.filename"))
    )
    offset = F.col("entry.offset").try_cast("long")
    length = F.col("entry.length").try_cast("long")
    in_bounds = (
        (offset >= 0) & (length > 0) & (offset + length <= F.col("stored_bytes"))
    )
    range_error = F.raise_error(
        F.concat("uri", F.lit(": no stored archive holds the range of "), line)
    )
    start = (
        F.when(in_bounds, F.col("start") + offset).otherwise(range_error).alias("start")
    )
    joined = members.part(F.col("method") == STORED, "start", "stored_bytes").join(
        entries, "left"
    )
    return joined.select(
        "entry.url", "entry.mime", "entry.digest", "uri", start, length.alias("length")
    )


def read_records(entries: DataFrame, *, keep_damaged: bool = False) -> DataFrame:
    """Read the records for any subset of :func:`read_index_entries`, coalescing nearby ranges into one request.

    Each record has a ``record_id``, ``record_type``, ``page_id``, ``url``, ``date``, ``payload`` and a
    ``payload_digest`` (base32 SHA-1) computed from the payload. A revisit has a null payload, the digest declared in
    its header, and the id of the original record in ``refers_to_record``.

    A corrupt record or a digest mismatch fails the job. With ``keep_damaged``, it is instead returned as a row with
    only ``uri``, ``start`` and ``error`` set.
    """

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranges = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for uri, package_ranges in groupby(ranges, itemgetter(0)):
            with open_file(uri) as file:
                for group in _coalesce_ranges(
                    (start, start + length) for _, start, length in package_ranges
                ):
                    base = group[0][0]
                    data = file.read_at(max(stop for _, stop in group) - base, base)
                    rows = [
                        _record(uri, pos, data[pos - base : stop - base], keep_damaged)
                        for pos, stop in group
                    ]
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    partitioned = repartition_by_keys(
        entries.select("uri", "start", "length"),
        "uri",
        F.floor(F.col("start") / _MAX_REQUEST_BYTES),
    )
    return partitioned.sortWithinPartitions("uri", "start").mapInArrow(
        fetch_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct to each revisit, containing the given columns of the record it refers to.

    The struct is null for other record types and for revisits whose original is not in ``records``. The input is
    materialized, so drop the payloads first unless they are needed. Heavily revisited records do not skew the join.
    """
    materialized = materialize(records.drop("original"))
    join_key = unique_column_name(records, "wanted_record")
    referenced_ids = (
        materialized.select(F.col("refers_to_record").alias(join_key))
        .dropna()
        .distinct()
    )
    candidates = materialized.select(
        F.col("record_id").alias(join_key), F.struct(*columns).alias("original")
    )
    originals = candidates.join(referenced_ids, join_key, "left_semi").dropDuplicates(
        [join_key]
    )
    keyed_records = materialized.withColumn(join_key, F.col("refers_to_record"))
    return lookup_join(keyed_records, originals, [join_key], "left").drop(join_key)


@contextmanager
def _open_package(uri: str) -> Iterator[pa.NativeFile]:
    """Open a package and add its URI to any parsing or decompression error."""
    with open_file(uri) as file:
        try:
            yield file
        except (ValueError, zlib.error) as error:
            raise ValueError(f"{uri}: {error}") from error


def _read_index_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, *member_fields, start, stop in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        with _open_package(uri) as file:
            for lines in read_split_lines(
                file.read_at, ZipMember(*member_fields), start, stop
            ):
                yield pa.record_batch(
                    {
                        "uri": pa.repeat(uri, len(lines)),
                        "line": pa.array(lines, pa.binary()),
                    }
                )


def _coalesce_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges into read requests, limiting the gap between ranges and the request size."""
    group = []
    for start, stop in ranges:
        if group and (
            start - group[-1][1] > _MAX_GAP_BYTES
            or stop - group[0][0] > _MAX_REQUEST_BYTES
        ):
            yield group
            group = []
        group.append((start, stop))
    yield group


def _record(uri: str, start: int, data: bytes, keep_damaged: bool) -> dict:
    try:
        headers, payload = decode_record(data)
        algorithm, _, declared_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        declared_digest = (
            declared_digest.upper()
            if algorithm.lower() == "sha1"
            and len(declared_digest) == _BASE32_SHA1_LENGTH
            else None
        )
        is_revisit = headers.get("warc-type") == REVISIT
        digest = declared_digest if is_revisit else payload_digest(payload)
        if declared_digest not in (None, digest):
            raise ValueError("the payload doesn't match its stated digest")
    except ValueError as error:
        if keep_damaged:
            return dict(uri=uri, start=start, error=str(error))
        raise ValueError(f"{uri} at byte {start}: {error}") from error
    page_id = headers.get(PAGE_ID_HEADER.lower())
    return dict(
        uri=uri,
        start=start,
        record_id=headers.get("warc-record-id"),
        record_type=headers.get("warc-type"),
        page_id=page_id and unquote(page_id),
        url=headers.get("warc-target-uri"),
        date=headers.get("warc-date"),
        refers_to_record=headers.get("warc-refers-to") if is_revisit else None,
        payload=None if is_revisit else payload,
        payload_digest=digest,
    )
