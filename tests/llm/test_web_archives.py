"""Test lossless web archive round trips and read/write compatibility with the standard library's zipfile and gzip."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import random
import shutil
import zipfile
from collections import Counter
from itertools import accumulate
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, table
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from verdance.llm import queries, queries_sql
from verdance.llm.archive_reader import (
    read_index_entries,
    list_package_members,
    read_records,
    resolve_revisits,
    read_package_manifest,
)
from verdance.llm.archive_writer import write_archives
from verdance.llm.kernels.index_pieces import read_split_lines, plan_index_splits
from verdance.llm.kernels.warc_records import encode_record, scan_records
from verdance.llm.kernels.zip_layout import (
    DEFLATED,
    STORED,
    ZipWriter,
    list_members,
    read_member_chunks,
)
from verdance.scaling.lookup import BROADCAST_SETTING
from verdance.sources.task_files import open_file

PAGES_SCHEMA = "page_id bigint, url string, html string"

# Synthetic payloads that mimic the delimiters of the enclosing WARC, ZIP and HTTP formats.
DELIMITER_LIKE_PAYLOADS = [
    "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc",
    "PK\x05\x06" + "\0" * 18,
    "HTTP/1.1 404\r\n\r\n",
]


def make_pages_df(spark, payloads: list):
    return table(
        spark,
        PAGES_SCHEMA,
        [(n, f"https://site.example/{n}", html) for n, html in enumerate(payloads)],
    )


def make_packages_df(spark, *paths):
    return table(spark, "uri string", [(path and str(path),) for path in paths])


def read_zip_members(path: Path) -> dict[str, bytes]:
    with open_file(str(path)) as file:
        members = list_members(file.read_at, file.size())
        return {
            member.name: b"".join(read_member_chunks(file.read_at, member, 100))
            for member in members
        }


def write_third_party_package(
    path: Path,
    payloads: list[bytes],
    compression: int = zipfile.ZIP_STORED,
    digest: str = "",
) -> Path:
    """Write a package as another tool might: uncompressed records and a multi-member gzip index with quoted numbers."""
    archive = io.BytesIO()
    lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    for i, payload in enumerate(payloads):
        header = f"WARC/1.0\r\nwarc-type:resource\r\n{digest}WARC-Target-URI: u{i}\r\nContent-Length: {len(payload)}"
        offset = archive.tell()
        length = archive.write(header.encode() + b"\r\n\r\n" + payload + b"\r\n\r\n")
        entry = dict(
            url=f"u{i}", filename="all.warc", offset=str(offset), length=str(length)
        )
        lines.append(f"u{i})/ 20200101000000 {json.dumps(entry)}\n".encode())
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/all.warc", archive.getvalue(), compression)
        package.writestr(
            "indexes/index.cdx.gz",
            b"".join(map(gzip.compress, [*lines[:-1], lines[-1].strip()])),
        )
    return path


def write_zip(
    path: Path, stored: dict[str, bytes], deflated: dict[str, bytes] | None = None
) -> Path:
    with zipfile.ZipFile(path, "w") as package:
        for contents, compression in (
            (stored, zipfile.ZIP_STORED),
            (deflated or {}, zipfile.ZIP_DEFLATED),
        ):
            for name, content in contents.items():
                package.writestr(name, content, compression)
    return path


def make_resource_records(payloads: list[bytes]) -> list[bytes]:
    """Return one compressed WARC resource record per payload."""
    headers = (
        {"WARC-Type": "resource", "WARC-Target-URI": f"u{i}"}
        for i in range(len(payloads))
    )
    return list(map(encode_record, headers, payloads))


def make_block_index(
    lines: list[bytes], n_summarised: int | None = None
) -> dict[str, bytes]:
    """Build an index of three-line gzip blocks and a summary of the first ``n_summarised`` blocks (all by default)."""
    blocks = [
        gzip.compress(b"".join(lines[i : i + 3])) for i in range(0, len(lines), 3)
    ]
    offsets = list(accumulate(map(len, blocks[:-1]), initial=0))[:n_summarised]
    summary = '!meta 0 {"format": "cdxj-gzip-1.0"}\n' + "".join(
        f'u)/ 2020 {{"offset": {offset}}}\n' for offset in offsets
    )
    return {
        "indexes/index.cdx.gz": b"".join(blocks),
        "indexes/index.idx": summary.encode(),
    }


def read_index_lines_by_split(path: Path, split_bytes: int) -> list[list[bytes]]:
    with open_file(str(path)) as file:
        plan = plan_index_splits(
            file.read_at, list(list_members(file.read_at, file.size())), split_bytes
        )
        splits = (
            read_split_lines(file.read_at, member, *split)
            for member in plan
            for split in plan[member]
        )
        return [
            [line + b"\n" for batch in split for line in batch if line]
            for split in splits
        ]


@pytest.mark.parametrize("zip64_limit", [50, 2**31])
def test_reads_members_from_classic_and_zip64_directories(
    tmp_path, monkeypatch, zip64_limit
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {
        "large": bytes(range(256)) * 9,
        "empty": b"",
        "ordner/größe.txt": b"ab" * 500,
        "small": b"x",
    }
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as package:
        package.comment = b"PK\x05\x06" + b"\0" * 18 + b" is only a comment"
        for i, (name, content) in enumerate(contents.items()):
            info = zipfile.ZipInfo(name)
            info.extra = b"\x55\x54\x01\x00\x00"
            package.writestr(
                info, content, [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED][i % 2]
            )
    assert (b"PK\x06\x06" in (tmp_path / "a.zip").read_bytes()) == (zip64_limit == 50)
    assert read_zip_members(tmp_path / "a.zip") == contents


def test_supports_offsets_beyond_four_gigabytes():
    class LargeOffsetStream(io.BytesIO):
        def tell(self) -> int:
            return super().tell() + 5 * 2**30

    writer = ZipWriter(stream := LargeOffsetStream())
    writer.add("padding", bytes(70_000), STORED)
    writer.add("far", b"away" * 9, DEFLATED)
    writer.finish()

    def read_at(length: int, offset: int) -> bytes:
        return stream.getvalue()[offset - 5 * 2**30 :][:length]

    _, member = list_members(read_at, stream.tell())
    assert (
        member.start > 2**32
        and b"".join(read_member_chunks(read_at, member, 5)) == b"away" * 9
    )


def test_payloads_round_trip_and_packages_are_readable_by_stdlib(spark, tmp_path):
    payloads = [
        *EDGE_CASE_TEXTS,
        *DELIMITER_LIKE_PAYLOADS,
        *(prose(n % 40, 200) for n in range(60)),
    ]
    pages_df = with_conflicting_columns(make_pages_df(spark, payloads)).repartition(2)
    packages_df = write_archives(
        pages_df, str(tmp_path), archive_bytes=3000, archives_per_package=3
    )
    records_df = resolve_revisits(
        read_records(read_index_entries(packages_df)), "payload"
    )
    actual_df = records_df.select(
        F.col("page_id").cast("int"), "url", F.coalesce("payload", "original.payload")
    )
    expected = [
        (n, f"https://site.example/{n}", (html or "").encode())
        for n, html in enumerate(payloads)
    ]
    assert collect_sorted_rows(actual_df) == expected
    assert packages_df.count() > 2 and collect_sorted_rows(
        packages_df.agg(F.sum("n_records"))
    ) == [(len(payloads),)]

    bodies = []
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{hashlib.sha256(package.read(resource['path'])).hexdigest()}"
                )
            for name in (
                name for name in package.namelist() if name.startswith("indexes/")
            ):
                lines = package.read(name).decode().splitlines()
                assert lines == sorted(lines) and all(
                    line.startswith("example,site)/") for line in lines
                )
                for entry in (json.loads(line.split(" ", 2)[2]) for line in lines):
                    data = package.read(f"archive/{entry['filename']}")[
                        entry["offset"] :
                    ][: entry["length"]]
                    bodies.append(gzip.decompress(data).split(b"\r\n\r\n", 2)[2][:-4])
    assert sorted(filter(None, bodies)) == sorted(
        {html.encode() for html in payloads if html}
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_deduplicates_payloads_meeting_min_size_keeping_largest_id(
    spark, tmp_path, setting, broadcast_bytes
):
    setting(BROADCAST_SETTING, broadcast_bytes)
    pages_df = make_pages_df(spark, ["ab", "ab", "abé", "other", *["abé"] * 200])
    records_df = read_records(
        read_index_entries(write_archives(pages_df, str(tmp_path), min_revisit_bytes=4))
    )
    actual_df = resolve_revisits(records_df, "page_id").selectExpr(
        "int(page_id) AS id", "record_type", "original.page_id"
    )
    response_ids = (0, 1, 3, 203)
    assert collect_sorted_rows(actual_df) == [
        (n, "response", None) if n in response_ids else (n, "revisit", "203")
        for n in range(204)
    ]


def test_handles_null_ids_invalid_urls_duplicate_rows_and_empty_input(spark, tmp_path):
    rows = [
        (None, None, "a"),
        (7, "x y\r\nWARC-Type: é", "a"),
        (7, "z", "a"),
        (7, "z", "a"),
        (None, "", "b"),
    ]
    records_df = read_records(
        read_index_entries(
            write_archives(table(spark, PAGES_SCHEMA, rows), f"{tmp_path}/odd")
        )
    )
    actual_df = resolve_revisits(records_df, "url").selectExpr(
        "page_id", "url", "record_type", "original.url AS first_url"
    )
    assert collect_sorted_rows(actual_df) == [
        (None, "about:blank", "response", None),
        (None, "about:blank", "revisit", "z"),
        ("7", "x%20y%0D%0AWARC-Type:%20%C3%A9", "revisit", "z"),
        *[("7", "z", "response", None)] * 2,
    ]
    assert (
        collect_sorted_rows(
            read_records(
                read_index_entries(
                    write_archives(make_pages_df(spark, []), f"{tmp_path}/none")
                )
            )
        )
        == []
    )
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_archives(make_pages_df(spark, ["a"]), f"{tmp_path}/odd")


def test_ignores_orphaned_package_from_failed_task_attempt(spark, tmp_path):
    write_archives(make_pages_df(spark, ["a"]), str(tmp_path))
    shutil.copy(next(tmp_path.glob("*.wacz")), tmp_path / "left-behind.wacz")
    assert collect_sorted_rows(
        read_records(read_index_entries(read_package_manifest(spark, str(tmp_path)))),
        "payload",
    ) == [(b"a",)]


def test_large_third_party_package_is_read_across_partitions(spark, tmp_path):
    payloads = [random.Random(n).randbytes(300_000) for n in range(40)]
    path = write_third_party_package(tmp_path / "a.wacz", payloads)
    records_df = read_records(
        read_index_entries(make_packages_df(spark, path, path, None))
    )
    rows = collect_sorted_rows(
        records_df.select("start", "payload", F.spark_partition_id())
    )
    assert [payload for _, payload, _ in rows] == payloads and len(
        {partition_id for *_, partition_id in rows}
    ) > 2


@pytest.mark.parametrize("piece_bytes", [1, 7, 150, 5000, 10**6])
def test_index_splits_cover_every_line_exactly_once(tmp_path, piece_bytes):
    lines = [b"%d" % n + b"x" * (9000 if n == 20 else n) + b"\n" for n in range(40)]
    unsummarised_index = {
        "indexes/index.cdx.gz": make_block_index(lines)["indexes/index.cdx.gz"]
    }
    uncompressed_indexes = [
        {"indexes/a.cdxj": b"".join(lines)},
        {"indexes/a.cdx": b"".join(lines)[:-1], "indexes/empty.cdxj": b""},
    ]
    for i, contents in enumerate(
        [
            *uncompressed_indexes,
            make_block_index(lines),
            make_block_index(lines, 9),
            unsummarised_index,
        ]
    ):
        splits = read_index_lines_by_split(
            write_zip(tmp_path / f"{i}.wacz", contents), piece_bytes
        )
        assert [line for split in splits for line in split] == lines
        assert len(splits) > 2 or piece_bytes > 150 or contents is unsummarised_index


def test_rejects_truncated_index_or_invalid_summary_offset(tmp_path):
    contents = make_block_index([b"line %d\n" % n for n in range(9)])
    truncated_index = {
        "indexes/index.cdx.gz": contents["indexes/index.cdx.gz"]
        + gzip.compress(b"lost\n")[:10]
    }
    for i, corrupt_index in enumerate(
        [truncated_index, contents | {"indexes/index.idx": b'u)/ 2020 {"offset": 25}'}]
    ):
        with pytest.raises(ValueError, match="middle of a gzip block"):
            read_index_lines_by_split(
                write_zip(tmp_path / f"{i}.wacz", corrupt_index), 20
            )


def test_large_index_of_any_format_is_split_across_partitions(spark, tmp_path):
    records = make_resource_records([b"page %d" % n for n in range(900)])
    byte_ranges = enumerate(
        zip(accumulate(map(len, records), initial=0), map(len, records))
    )
    entries = (
        dict(url=f"u{n}", filename="a.warc.gz", offset=offset, length=length)
        for n, (offset, length) in byte_ranges
    )
    lines = [f"u)/ 2020 {json.dumps(entry)}\n".encode() for entry in entries]
    archive = {"archive/a.warc.gz": b"".join(records)}
    index = {"indexes/a.cdxj": b"".join(lines)}
    for i, contents in enumerate(
        [[archive | index], [archive | make_block_index(lines)], [archive, index]]
    ):
        path = write_zip(tmp_path / f"{i}.wacz", *contents)
        entries_df = read_index_entries(make_packages_df(spark, path), piece_bytes=500)
        rows, data = (
            collect_sorted_rows(
                entries_df.select("start", "length", F.spark_partition_id())
            ),
            path.read_bytes(),
        )
        assert [data[start : start + length] for start, length, _ in rows] == records
        assert (
            max(Counter(partition_id for *_, partition_id in rows).values())
            < len(records) / 3
        )


@pytest.mark.parametrize("chunk_bytes", [1, 3, 100, 10**7])
def test_scan_finds_boundaries_of_uncompressed_and_compressed_records(chunk_bytes):
    def scan_in_chunks(data: bytes) -> list[tuple[str, int]]:
        chunks = (
            data[offset : offset + chunk_bytes]
            for offset in range(0, len(data), chunk_bytes)
        )
        return [
            (headers["warc-target-uri"], length)
            for headers, length in scan_records(chunks)
        ]

    compressed = make_resource_records(
        [
            bytes(3_000_000),
            b"",
            *map(str.encode, DELIMITER_LIKE_PAYLOADS),
            random.Random(0).randbytes(999),
        ]
    )
    mixed = [
        gzip.decompress(record) if i % 2 else record
        for i, record in enumerate(compressed)
    ]
    for records in (compressed, mixed, []):
        assert scan_in_chunks(b"".join(records)) == [
            (f"u{i}", len(record)) for i, record in enumerate(records)
        ]
    error_cases = {
        compressed[1][:-1]: "middle of a record",
        mixed[1][:-1]: "middle of a record",
        gzip.compress(mixed[1] * 2): "compressed together",
        compressed[1] + b"made-up damage": "no WARC record",
    }
    for data, expected_error in error_cases.items():
        with pytest.raises(ValueError, match=expected_error):
            scan_in_chunks(data)


def test_reads_all_records_from_package_without_index(spark, tmp_path):
    payloads = [random.Random(n).randbytes(n * 30_000) for n in range(12)]
    records = make_resource_records(payloads)
    archives = {
        "archive/a.warc.gz": b"".join(records[:8]),
        "archive/b.warc": gzip.decompress(b"".join(records[8:])),
    }
    unindexed_path = write_zip(
        tmp_path / "bare.wacz", {"archive/": b"", **archives, "datapackage.json": b"{}"}
    )
    packages_df = make_packages_df(
        spark,
        unindexed_path,
        write_third_party_package(tmp_path / "indexed.wacz", [b"indexed"]),
    )
    rows = collect_sorted_rows(
        read_records(read_index_entries(packages_df)), "uri", "start", "payload"
    )
    assert [payload for *_, payload in rows] == [*payloads, b"indexed"]


def test_corrupt_record_does_not_affect_other_records(spark, tmp_path):
    packages_df = write_archives(
        make_pages_df(spark, [prose(n, 100) for n in range(3)]).coalesce(1),
        str(tmp_path),
    )
    entries_df, [path] = read_index_entries(packages_df), tmp_path.glob("*.wacz")
    [(start,)] = collect_sorted_rows(entries_df.filter("url LIKE '%/1'"), "start")
    with open(path, "r+b") as file:
        file.seek(start + 40)
        file.write(b"made-up damage")
    assert collect_sorted_rows(
        read_records(entries_df.filter("url NOT LIKE '%/1'")), "page_id"
    ) == [("0",), ("2",)]
    all_records_df = read_records(entries_df, keep_damaged=True).select(
        "page_id", F.isnull("error")
    )
    assert collect_sorted_rows(all_records_df) == [
        (None, False),
        ("0", True),
        ("2", True),
    ]
    with pytest.raises(Exception, match=f"at byte {start}"):
        read_records(entries_df).collect()


def test_rejects_invalid_packages(spark, tmp_path):
    truncated_path = tmp_path / "cut.wacz"
    truncated_path.write_bytes(
        write_third_party_package(tmp_path / "whole.wacz", [b"a"]).read_bytes()[:-3]
    )
    with pytest.raises(Exception, match="cut.wacz: there is no ZIP directory"):
        list_package_members(make_packages_df(spark, truncated_path)).collect()
    deflated_path = write_third_party_package(
        tmp_path / "deflated.wacz", [b"a"], zipfile.ZIP_DEFLATED
    )
    with pytest.raises(Exception, match="no stored archive holds"):
        read_index_entries(make_packages_df(spark, deflated_path)).collect()
    bad_digest_path = write_third_party_package(
        tmp_path / "wrong.wacz",
        [b"a"],
        digest=f"WARC-Payload-Digest: sha1:{'A' * 32}\r\n",
    )
    with pytest.raises(Exception, match="stated digest"):
        read_records(
            read_index_entries(make_packages_df(spark, bad_digest_path))
        ).collect()


def test_archived_pages_query_matches_sql(spark, data_dir, tmp_path):
    make_pages_df(
        spark, [*EDGE_CASE_TEXTS, *DELIMITER_LIKE_PAYLOADS * 3]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    for input_dir in (data_dir, str(tmp_path)):
        assert_same_rows(
            queries.archived_pages(spark, input_dir),
            run_corpus_sql(input_dir, queries_sql.ARCHIVED_PAGES),
        )
