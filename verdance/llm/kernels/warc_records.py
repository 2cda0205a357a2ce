"""Encoding, decoding and scanning of WARC records (ISO 28500), compressed individually to allow byte-range reads."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator, Mapping

GZIP_WBITS = 16 + zlib.MAX_WBITS

_GZIP_MARK, _RECORD_MARK = b"\x1f\x8b", b"WARC/"
_LINE_END, _BLANK_LINE = b"\r\n", b"\r\n\r\n"
_COMPRESSION_LEVEL = 3
_INFLATE_CHUNK_BYTES = 1024 * 1024


def payload_digest(payload: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest of a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(headers: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialise a record as a single gzip member, omitting headers whose value is ``None``."""
    fields = (
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    raw_header = "\r\n".join(
        ["WARC/1.1", *fields, f"Content-Length: {len(block)}"]
    ).encode()
    return zlib.compress(
        raw_header + _BLANK_LINE + block + _BLANK_LINE, _COMPRESSION_LEVEL, GZIP_WBITS
    )


def decode_record(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a plain or gzipped record into its headers, keyed by lowercase name, and its payload.

    For an HTTP message, the payload is the body exactly as captured. Raises ``ValueError`` if the record is corrupt.
    """
    try:
        data = (
            zlib.decompress(data, GZIP_WBITS) if data.startswith(_GZIP_MARK) else data
        )
    except zlib.error as error:
        raise ValueError(f"the record cannot be inflated: {error}") from error
    raw_header, _, rest = data.partition(_BLANK_LINE)
    headers, length = _parse_header(raw_header)
    if length > len(rest):
        raise ValueError("the record is shorter than its stated length")
    block = rest[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    return headers, block.partition(_BLANK_LINE)[2] if is_http else block


def scan_records(chunks: Iterable[bytes]) -> Iterator[tuple[dict[str, str], int]]:
    """Yield the headers and stored length of each record in an archive, in order, without buffering whole records."""
    nonempty_chunks = filter(None, chunks)
    buffer = b""
    while buffer or (buffer := next(nonempty_chunks, b"")):
        headers, length, buffer = (
            _scan_compressed_record
            if buffer[0] == _GZIP_MARK[0]
            else _scan_plain_record
        )(buffer, nonempty_chunks)
        yield headers, length


def _scan_plain_record(
    data: bytes, chunks: Iterator[bytes]
) -> tuple[dict[str, str], int, bytes]:
    """Return the headers and length of the record at the start of ``data``, and any bytes read past its end."""
    while _BLANK_LINE not in data and _RECORD_MARK.startswith(
        data[: len(_RECORD_MARK)]
    ):
        data += _next_chunk(chunks)
    raw_header = data[: data.find(_BLANK_LINE)]
    headers, block_bytes = _parse_header(raw_header)
    length = remaining = len(raw_header) + block_bytes + 2 * len(_BLANK_LINE)
    while remaining > len(data):
        remaining = remaining - len(data)
        data = _next_chunk(chunks)
    return headers, length, data[remaining:]


def _scan_compressed_record(
    data: bytes, chunks: Iterator[bytes]
) -> tuple[dict[str, str], int, bytes]:
    decompressor, bytes_read = zlib.decompressobj(GZIP_WBITS), len(data)

    def decompress_chunks(pending: bytes) -> Iterator[bytes]:
        nonlocal bytes_read
        while not decompressor.eof:
            content, pending = (
                decompressor.decompress(pending, _INFLATE_CHUNK_BYTES),
                decompressor.unconsumed_tail,
            )
            if content:
                yield content
            elif not decompressor.eof:
                pending = _next_chunk(chunks)
                bytes_read += len(pending)

    decompressed_chunks = decompress_chunks(data)
    headers, _, trailing_data = _scan_plain_record(b"", decompressed_chunks)
    if trailing_data or next(decompressed_chunks, None):
        raise ValueError("records that are compressed together cannot be read by range")
    return headers, bytes_read - len(decompressor.unused_data), decompressor.unused_data


def _next_chunk(chunks: Iterator[bytes]) -> bytes:
    if chunk := next(chunks, None):
        return chunk
    raise ValueError("the archive ends in the middle of a record")


def _parse_header(raw_header: bytes) -> tuple[dict[str, str], int]:
    """Return a record's headers and the length of its content block."""
    version, *lines = raw_header.split(_LINE_END)
    if not version.startswith(_RECORD_MARK):
        raise ValueError("no WARC record starts here")
    fields = (line.decode(errors="replace").partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip() for name, _, value in fields}
    if (length := int(headers.get("content-length", -1))) < 0:
        raise ValueError("the record states no length")
    return headers, length
