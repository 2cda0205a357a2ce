"""Range-based reading of ZIP members via the central directory, and a streaming ZIP64 writer that never seeks."""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO, NamedTuple

STORED, DEFLATED = 0, 8

# Record signatures and little-endian struct layouts from the ZIP file format specification.
_LOCAL_MARK, _LOCAL = b"PK\x03\x04", "<4s5H3L2H"
_CENTRAL_MARK = b"PK\x01\x02"
_CENTRAL = "<4s6H3L5H2L"
_END_MARK, _END = b"PK\x05\x06", "<4s4H2LH"
_END64_MARK, _END64 = b"PK\x06\x06", "<4sQ2H2L4Q"
_LOCATOR_MARK, _LOCATOR = b"PK\x06\x07", "<4sLQL"
_ZIP64_FIELD, _ZIP64_VERSION = 1, 45
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_FIRST_DOS_DATE = 0x21
_MAX_16, _MAX_32 = 0xFFFF, 0xFFFFFFFF

ReadRange = Callable[[int, int], bytes]
"""A function ``read(length, offset)`` that returns ``length`` bytes starting at ``offset``."""


class ZipMember(NamedTuple):
    """A ZIP entry. Its data spans ``stored_bytes`` bytes from ``start``; ``crc`` covers the uncompressed content."""

    name: str
    method: int
    start: int
    stored_bytes: int
    crc: int


def list_members(read: ReadRange, file_bytes: int) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory, reading only the fixed-size part of each local header."""
    directory = read(*_locate_central_directory(read, file_bytes))
    pos = 0
    while pos < len(directory):
        entry = _unpack(_CENTRAL_MARK, _CENTRAL, directory, pos)
        (
            _,
            _,
            flags,
            method,
            _,
            _,
            crc,
            stored_bytes,
            uncompressed_bytes,
            name_len,
            extra_len,
            comment_len,
            *_,
            header_offset,
        ) = entry
        pos += struct.calcsize(_CENTRAL)
        name = directory[pos : pos + name_len].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        extra = directory[pos + name_len : pos + name_len + extra_len]
        pos += name_len + extra_len + comment_len
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"the member {name} is encrypted")
        _, stored_bytes, header_offset = _resolve_zip64_values(
            [uncompressed_bytes, stored_bytes, header_offset], extra
        )
        *_, local_name_len, local_extra_len = _read_record(
            read, _LOCAL_MARK, _LOCAL, header_offset
        )
        start = (
            header_offset + struct.calcsize(_LOCAL) + local_name_len + local_extra_len
        )
        yield ZipMember(name, method, start, stored_bytes, crc)


def read_member_chunks(
    read: ReadRange, member: ZipMember, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield a member's uncompressed content, reading ``chunk_bytes`` at a time. The CRC is checked only at the end."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"the member {member.name} has the unknown compression method {member.method}"
        )
    decompressor = zlib.decompressobj(-zlib.MAX_WBITS)
    crc = 0
    for offset in range(0, member.stored_bytes, chunk_bytes):
        chunk = read(
            min(chunk_bytes, member.stored_bytes - offset), member.start + offset
        )
        if member.method == DEFLATED:
            chunk = decompressor.decompress(chunk)
        crc = zlib.crc32(chunk, crc)
        yield chunk
    if crc != member.crc:
        raise ValueError(f"the member {member.name} doesn't match its checksum")


class ZipWriter:
    """Writes ZIP members to a stream. All sizes and offsets use ZIP64 fields, so the archive can grow to any size."""

    def __init__(self, stream: BinaryIO):
        self._stream, self._entries = stream, []

    def add(self, name: str, content: bytes, method: int) -> None:
        """Write one member."""
        data = (
            content
            if method == STORED
            else zlib.compress(content, wbits=-zlib.MAX_WBITS)
        )
        filename = name.encode()
        sizes = (len(content), len(data))
        header_offset = self._stream.tell()
        common_fields = (
            _ZIP64_VERSION,
            _UTF8_FLAG,
            method,
            0,
            _FIRST_DOS_DATE,
            zlib.crc32(content),
            _MAX_32,
            _MAX_32,
        )
        extra = _pack_zip64_field(*sizes)
        self._stream.write(
            struct.pack(_LOCAL, _LOCAL_MARK, *common_fields, len(filename), len(extra))
            + filename
            + extra
        )
        self._stream.write(data)
        extra = _pack_zip64_field(*sizes, header_offset)
        central_fields = (len(filename), len(extra), 0, 0, 0, 0, _MAX_32)
        self._entries.append(
            struct.pack(
                _CENTRAL, _CENTRAL_MARK, _ZIP64_VERSION, *common_fields, *central_fields
            )
            + filename
            + extra
        )

    def finish(self) -> None:
        """Write the central directory and the end-of-central-directory records."""
        directory = b"".join(self._entries)
        start = self._stream.tell()
        count = len(self._entries)
        end64_fields = (
            struct.calcsize(_END64) - struct.calcsize("<4sQ"),
            _ZIP64_VERSION,
            _ZIP64_VERSION,
            0,
            0,
        )
        self._stream.write(
            directory
            + struct.pack(
                _END64, _END64_MARK, *end64_fields, count, count, len(directory), start
            )
            + struct.pack(_LOCATOR, _LOCATOR_MARK, 0, start + len(directory), 1)
            + struct.pack(_END, _END_MARK, 0, 0, _MAX_16, _MAX_16, _MAX_32, _MAX_32, 0)
        )


def _locate_central_directory(read: ReadRange, file_bytes: int) -> tuple[int, int]:
    """Return the length and offset of the central directory, using the ZIP64 end record if present."""
    end_len = struct.calcsize(_END)
    locator_len = struct.calcsize(_LOCATOR)
    tail_len = min(file_bytes, locator_len + end_len + _MAX_16)
    tail = read(tail_len, file_bytes - tail_len)
    pos = max(tail_len - end_len + len(_END_MARK), 0)
    # The archive comment may also contain the signature, so accept only a record whose comment ends exactly at EOF.
    while (pos := tail.rfind(_END_MARK, 0, pos)) >= 0:
        *_, length, start, comment_len = _unpack(_END_MARK, _END, tail, pos)
        if pos + end_len + comment_len == tail_len:
            if pos >= locator_len and tail.startswith(_LOCATOR_MARK, pos - locator_len):
                _, end64_offset, _ = _unpack(
                    _LOCATOR_MARK, _LOCATOR, tail, pos - locator_len
                )
                *_, length, start = _read_record(
                    read, _END64_MARK, _END64, end64_offset
                )
            return length, start
    raise ValueError("there is no ZIP directory at the end of the file")


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace each value that overflowed 32 bits with the next 64-bit value from the ZIP64 extra field."""
    n_overflowed, pos = values.count(_MAX_32), 0
    while n_overflowed and pos + 4 <= len(extra):
        field_id, length = struct.unpack_from("<2H", extra, pos)
        if field_id == _ZIP64_FIELD and 8 * n_overflowed <= min(
            length, len(extra) - pos - 4
        ):
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _MAX_32 else value for value in values
            ]
        pos += 4 + length
    if n_overflowed:
        raise ValueError("a ZIP64 field is missing from the directory")
    return values


def _pack_zip64_field(*values: int) -> bytes:
    return struct.pack(f"<2H{len(values)}Q", _ZIP64_FIELD, 8 * len(values), *values)


def _read_record(read: ReadRange, signature: bytes, layout: str, offset: int) -> tuple:
    return _unpack(signature, layout, read(struct.calcsize(layout), offset), 0)


def _unpack(signature: bytes, layout: str, data: bytes, offset: int) -> tuple:
    if not data.startswith(signature, offset) or offset + struct.calcsize(layout) > len(
        data
    ):
        raise ValueError("a ZIP record is damaged")
    return struct.unpack_from(layout, data, offset)[1:]
