"""Executor-side file I/O through PyArrow, for mounted file systems, HDFS, S3 and GCS."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

import pyarrow as pa
from pyarrow import fs

TEMP_SUFFIX = ".000"
"""Suffix of a temporary file that is still being written or was left behind by an interrupted write."""

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CONNECTIONS: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a URI and the path within it. The path is never percent-decoded."""
    match = _URI.match(uri)
    if match is None or match["scheme"] == "file":
        return fs.LocalFileSystem(), match["path"] if match else uri
    root_uri = f"{_ARROW_SCHEMES.get(match['scheme'], match['scheme'])}://{match['authority'] or ''}"
    if root_uri not in _CONNECTIONS:
        _CONNECTIONS[root_uri] = fs.FileSystem.from_uri(root_uri)
    filesystem, base_path = _CONNECTIONS[root_uri]
    return filesystem, base_path.rstrip("/") + match["path"]


def file_size(uri: str) -> int | None:
    """Return the file size in bytes, or ``None`` if the file does not exist."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.get_file_info(path).size


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading raw bytes, without decompression."""
    filesystem, path = resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def read_file(uri: str) -> bytes:
    """Return the full contents of a file."""
    with open_file(uri) as stream:
        return stream.read()


@contextmanager
def create_file(
    uri: str, validate: Callable[[pa.NativeFile], None] | None = None
) -> Iterator[pa.NativeFile]:
    """Write to a unique temporary file and rename it on success, so the final path never holds a partial file.

    If given, ``validate`` is called with the written file before the rename. If it raises, the file is discarded.
    """
    filesystem, path = resolve_filesystem(uri)
    parent_dir = posixpath.dirname(path)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}{TEMP_SUFFIX}"
    filesystem.create_dir(parent_dir)
    try:
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if validate is not None:
            with filesystem.open_input_file(temp_path) as temp_file:
                validate(temp_file)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise
