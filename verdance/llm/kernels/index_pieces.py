"""Split the index of a ZIP-packaged web archive into byte ranges that can be read independently."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

from verdance.llm.kernels.warc_records import GZIP_WBITS, scan_records
from verdance.llm.kernels.zip_layout import (
    STORED,
    ZipMember,
    ReadRange,
    read_member_chunks,
)

ARCHIVES, INDEXES = "archive/", "indexes/"

_INDEX_NAME = re.compile(rf"({INDEXES}.*)\.cdxj?(?:\.gz)?", re.DOTALL)
_CHUNK_BYTES = 256 * 1024
_PEEK_BYTES = 4096


def plan_index_splits(
    read: ReadRange, members: Sequence[ZipMember], split_bytes: int
) -> dict[ZipMember, list[tuple[int, int]]]:
    """Map each index member of a package to byte ranges that together cover the whole member.

    An index stored without ZIP compression is split about every ``split_bytes``: plain text at line boundaries, and
    gzip at the block offsets listed in its secondary index (``.idx``). If the package has no index, each archive is
    returned as a single split to be scanned instead.
    """
    members_by_name = {member.name: member for member in members}
    splits = {}
    for member in members:
        if name_match := _INDEX_NAME.fullmatch(member.name):
            if member.method != STORED or member.stored_bytes <= split_bytes:
                starts = []
            elif member.name.endswith(".gz"):
                starts = _read_block_offsets(
                    read, members_by_name.get(f"{name_match[1]}.idx")
                )
            else:
                starts = (
                    _find_next_line_start(read, member, offset)
                    for offset in range(split_bytes, member.stored_bytes, split_bytes)
                )
            boundaries = {
                start // split_bytes: start
                for start in starts
                if 0 < start < member.stored_bytes
            }
            splits[member] = list(
                pairwise([0, *sorted(boundaries.values()), member.stored_bytes])
            )
    return splits or {
        member: [(0, member.stored_bytes)]
        for member in members
        if member.name.startswith(ARCHIVES)
    }


def read_split_lines(
    read: ReadRange, member: ZipMember, start: int, stop: int
) -> Iterator[list[bytes]]:
    """Yield the index lines of one split in batches. The checksum is verified only if the split is the whole member."""
    is_whole_member = stop - start == member.stored_bytes
    chunks = (
        read_member_chunks(read, member, _CHUNK_BYTES)
        if is_whole_member
        else _stored(read, member, start, stop, _CHUNK_BYTES)
    )
    if member.name.startswith(ARCHIVES):
        return _index_lines_from_archive(member.name.removeprefix(ARCHIVES), chunks)
    return _split_lines(
        _decompress_gzip(chunks) if member.name.endswith(".gz") else chunks
    )


def _stored(
    read: ReadRange, member: ZipMember, start: int, stop: int, chunk_bytes: int
) -> Iterator[bytes]:
    return (
        read(min(chunk_bytes, stop - offset), member.start + offset)
        for offset in range(start, stop, chunk_bytes)
    )


def _find_next_line_start(read: ReadRange, member: ZipMember, offset: int) -> int:
    for chunk in _stored(read, member, offset, member.stored_bytes, _PEEK_BYTES):
        if b"\n" in chunk:
            return offset + chunk.index(b"\n") + 1
        offset += len(chunk)
    return offset


def _read_block_offsets(
    read: ReadRange, secondary_index: ZipMember | None
) -> Iterator[int]:
    for lines in _split_lines(
        read_member_chunks(read, secondary_index, _CHUNK_BYTES)
        if secondary_index
        else []
    ):
        block_lines = (
            line for line in lines if b" {" in line and not line.startswith(b"!")
        )
        yield from (
            int(json.loads(line[line.index(b" {") :]).get("offset", 0))
            for line in block_lines
        )


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield lines
    yield [remainder]


def _decompress_gzip(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Decompress a stream of concatenated, complete gzip members."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            decompressor = decompressor or zlib.decompressobj(GZIP_WBITS)
            yield decompressor.decompress(chunk)
            chunk = decompressor.unused_data
            if decompressor.eof:
                decompressor = None
    if decompressor:
        raise ValueError("the index ends in the middle of a gzip block")


def _index_lines_from_archive(
    filename: str, chunks: Iterable[bytes]
) -> Iterator[list[bytes]]:
    """Generate index lines by scanning an archive, with placeholders for the sort key and timestamp."""
    lines, offset, flushed_offset = [], 0, 0
    for headers, length in scan_records(chunks):
        entry = dict(
            url=headers.get("warc-target-uri"),
            digest=headers.get("warc-payload-digest"),
        )
        lines.append(
            f"- - {json.dumps(entry | dict(filename=filename, offset=offset, length=length))}".encode()
        )
        offset += length
        if offset - flushed_offset >= _CHUNK_BYTES:
            yield lines
            lines, flushed_offset = [], offset
    yield lines
