"""Column expressions for URLs, folders and object keys. Paths are always split on segment boundaries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.functions.text import null_if_empty, trim_whitespace


def url_to_folder(url: Column) -> Column:
    """Normalize a provider URL to ``bucket/.../product``, or null if the resulting path is empty."""
    path = F.regexp_replace(
        trim_whitespace(url), r"\A(?:gs://|s3://|https://[^/]*/)", ""
    )
    return null_if_empty(F.regexp_replace(path, r"/++(?:index\.html)?\z", ""))


def join_path(*parts: Column) -> Column:
    """Join the parts with slashes; null if any part is null."""
    tokens = [token for part in parts for token in (F.lit("/"), part)]
    return F.concat(*tokens[1:])


def segment_count(path: Column) -> Column:
    """Count the segments in a path, including empty ones."""
    return F.size(F.split(path, "/"))


def segment_at(path: Column, index: int) -> Column:
    """Return the segment at the zero-based ``index``, or null if out of range."""
    return F.get(F.split(path, "/"), index)


def last_segment(path: Column) -> Column:
    """Return the basename of a file or folder path."""
    return F.substring_index(path, "/", -1)


def leading_segments(path: Column, count: Column) -> Column:
    """Return the first ``count`` segments, or the whole path if it has fewer."""
    return F.call_function("substring_index", path, F.lit("/"), count)


def drop_leading_segments(path: Column, count: int) -> Column:
    """Strip the first ``count`` segments; null if no segments remain."""
    return F.get(F.split(path, "/", count + 1), count)


def parent(path: Column) -> Column:
    """Return the parent path, or null if the path contains no slash."""
    return F.when(
        path.contains("/"),
        F.left(path, F.length(path) - F.length(last_segment(path)) - 1),
    )


def relative_to(path: Column, folder: Column) -> Column:
    """Return the path relative to ``folder``. Assumes the path is under that folder."""
    return F.substr(path, F.length(folder) + 2)


def is_unsafe_path(path: Column) -> Column:
    """Return whether any segment is empty, ``.`` or ``..``, which risks path traversal or an invalid file path."""
    return path.rlike(r"(?:\A|/)\.{0,2}(?:/|\z)")
