"""Write web pages as ZIP-packaged web archives in the WACZ layout, with one CDXJ index per WARC member."""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain, islice
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.llm.archive_reader import (
    MANIFEST,
    PAGE_ID_HEADER,
    RESPONSE,
    REVISIT,
    read_package_manifest,
)
from verdance.llm.columns import encode_utf8
from verdance.llm.kernels.index_pieces import ARCHIVES, INDEXES
from verdance.llm.kernels.warc_records import encode_record, payload_digest
from verdance.llm.kernels.zip_layout import DEFLATED, STORED, ZipWriter
from verdance.scaling.lookup import lookup_join
from verdance.sources.storage import resolve_uri_prefix
from verdance.sources.task_files import create_file

PLACEHOLDER_URL = "about:blank"

# Standard WARC profile for a revisit record whose payload is identical to the original's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_PAGE_LIST_HEADER = (
    b'{"format": "json-pages-1.0", "id": "pages", "title": "Entry pages"}\n'
)
_ROWS_PER_BATCH = 256


class _Archive(NamedTuple):
    records: bytearray
    index_lines: list[str]


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
    archive_bytes: int = 16 * 1024 * 1024,
    archives_per_package: int = 64,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one WARC record per row to a new folder, and return the ``uri`` and ``n_records`` of each package.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as the
    response, and the others as revisits that refer to it and have no payload. Duplicates are found by SHA-256 in a
    first pass that does not shuffle the payloads. ``captured_at`` (UTC) is used as the date of every record.

    Each task buffers one archive of about ``archive_bytes`` at a time. Every task attempt uses unique package names
    and Spark commits the manifest, so orphaned files from a lost executor are never read.

    A null payload is written as empty. URL characters that are invalid in a header are percent-encoded, and a null or
    empty URL becomes ``about:blank``. Null ids sort lowest, ties are broken by the greatest URL, and exact duplicates
    of the selected row are all written as responses. Other columns are not read, and empty input writes no packages.
    """
    spark = pages.sparkSession
    root = resolve_uri_prefix(pages.sparkSession, folder)
    page = F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias(
        "page"
    )
    content_hash = F.when(
        F.octet_length("payload") >= min_revisit_bytes, F.unhex(F.sha2("payload", 256))
    )
    hashed = pages.select(page, encode_utf8(payload_col).alias("payload")).withColumn(
        "content", content_hash
    )
    originals = (
        hashed.groupBy("content")
        .agg(F.when(F.count("*") > 1, F.max("page")).alias("original"))
        .dropna()
    )
    # Include the id so that rows with the same payload get different salts if the join is salted.
    joined = lookup_join(
        hashed.withColumn("id", F.col("page.id")), originals, ["content"], "left"
    )
    original = F.when(F.col("original") != F.col("page"), F.col("original")).alias(
        "original"
    )

    def write_packages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROWS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _ROWS_PER_BATCH)
        )
        archives = _build_archives(
            (row for chunk in chunks for row in chunk.to_pylist()),
            captured_at,
            archive_bytes,
        )
        for first in archives:
            name = f"{uuid.uuid4().hex}.wacz"
            package_archives = chain(
                [first], islice(archives, archives_per_package - 1)
            )
            yield pa.record_batch(
                {
                    "name": [name],
                    "n_records": [_write_package(root + name, package_archives)],
                }
            )

    manifest = joined.select("page", "payload", original).mapInArrow(
        write_packages, "name string, n_records bigint"
    )
    manifest.write.parquet(root + MANIFEST)
    return read_package_manifest(spark, folder)


def _build_archives(
    rows: Iterable[dict], captured_at: datetime, archive_bytes: int
) -> Iterator[tuple[str, _Archive]]:
    """Encode rows as records and index lines, yielding ``(name, archive)`` pairs of about ``archive_bytes`` each."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    archive_num = 0
    archive = _Archive(bytearray(), [])
    for row in rows:
        record, entry = _record(row["page"], row["payload"], row["original"], date)
        entry |= dict(
            filename=f"data-{archive_num:05d}.warc.gz",
            offset=len(archive.records),
            length=len(record),
        )
        archive.records.extend(record)
        archive.index_lines.append(
            f"{_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
        )
        if len(archive.records) >= archive_bytes:
            yield f"data-{archive_num:05d}", archive
            archive_num = archive_num + 1
            archive = _Archive(bytearray(), [])
    if archive.records:
        yield f"data-{archive_num:05d}", archive


def _record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[bytes, dict]:
    """Return an encoded record and its index entry: a revisit if ``original`` is set, otherwise a response."""
    digest = f"sha1:{payload_digest(payload)}"
    url = _target_uri(page)
    headers = {
        "WARC-Type": REVISIT if original else RESPONSE,
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": digest,
        PAGE_ID_HEADER: None if page["id"] is None else quote(str(page["id"])),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original),
            "WARC-Refers-To-Date": date,
        }
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if original else payload
    )
    entry = dict(
        url=url,
        mime=f"warc/{REVISIT}" if original else "text/html",
        status=200,
        digest=digest,
    )
    return encode_record(headers, block), entry


def _write_package(uri: str, archives: Iterable[tuple[str, _Archive]]) -> int:
    resources, n_records = [], 0
    with create_file(uri) as stream:
        writer = ZipWriter(stream)

        def add_resource(path: str, content: bytes, method: int) -> None:
            writer.add(path, content, method)
            digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
            resources.append(
                dict(
                    name=path.rpartition("/")[2],
                    path=path,
                    hash=digest,
                    bytes=len(content),
                )
            )

        for name, archive in archives:
            add_resource(f"{ARCHIVES}{name}.warc.gz", archive.records, STORED)
            add_resource(
                f"{INDEXES}{name}.cdxj",
                "".join(sorted(archive.index_lines)).encode(),
                DEFLATED,
            )
            n_records += len(archive.index_lines)
        add_resource("pages/pages.jsonl", _PAGE_LIST_HEADER, DEFLATED)
        descriptor = dict(
            profile="data-package", wacz_version="1.1.1", resources=resources
        )
        writer.add("datapackage.json", json.dumps(descriptor).encode(), DEFLATED)
        writer.finish()
    return n_records


def _record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can refer to its original without reading it."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((page['id'], page['url'], digest, date))).urn}>"


def _target_uri(page: dict) -> str:
    return quote(page["url"] or PLACEHOLDER_URL, safe=punctuation)


def _surt_key(url: str) -> str:
    """Return the URL's SURT key, which reverses the host labels so that pages from the same site sort together."""
    host, path_and_query = re.match(
        r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)", url.lower()
    ).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
