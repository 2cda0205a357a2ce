"""Convert between well-known text (WKT) and nested arrays of polygons, rings and ``(x, y)`` vertices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdance.functions.text import NUMBER_PATTERN, matches_fully

POLYGONS_TYPE = "array<array<array<struct<x: double, y: double>>>>"


def _list_pattern(item: str) -> str:
    """Build a regex for a parenthesised list. Possessive quantifiers avoid recursion on very long rings."""
    return rf"\(\s*+{item}\s*+(?:,\s*+{item}\s*+)*+\)"


_VERTEX_PATTERN = rf"{NUMBER_PATTERN}\s++{NUMBER_PATTERN}"
_BODY_PATTERNS = {
    "POINT": rf"\(\s*+{_VERTEX_PATTERN}\s*+\)",
    "POLYGON": _list_pattern(_list_pattern(_VERTEX_PATTERN)),
    "MULTIPOLYGON": _list_pattern(_list_pattern(_list_pattern(_VERTEX_PATTERN))),
}
SUPPORTED_GEOMETRY_TYPES = tuple(_BODY_PATTERNS)


def wkt_geometry_type(wkt: Column) -> Column:
    """Classify WKT as ``POINT``, ``POLYGON`` or ``MULTIPOLYGON``, or else ``missing``, ``empty`` or ``unreadable``."""
    geometry_type = F.when(wkt.isNull() | matches_fully(wkt, r"\s*+"), "missing")
    for name, body in _BODY_PATTERNS.items():
        geometry_type = geometry_type.when(
            matches_fully(wkt, rf"\s*+(?i:{name})\s*+{body}\s*+"), name
        )
    return geometry_type.when(
        matches_fully(wkt, rf"(?i)\s*+(?:{'|'.join(_BODY_PATTERNS)})\s*+EMPTY\s*+"),
        "empty",
    ).otherwise("unreadable")


def parse_wkt_polygons(wkt: Column) -> Column:
    """Parse well-formed WKT, keeping the coordinates exactly as written. A point becomes a single-vertex ring."""

    def parse_vertex(pair: Column) -> Column:
        x, y = (
            F.substring_index(pair, " ", index).try_cast("double") for index in (1, -1)
        )
        return F.struct(x.alias("x"), y.alias("y"))

    def parse_ring(ring_text: Column) -> Column:
        return F.transform(
            F.regexp_extract_all(ring_text, F.lit(r"[^ ,()]++ [^ ,()]++"), 0),
            parse_vertex,
        )

    normalized = F.regexp_replace(wkt, r"\s{2,}+|[\s&&[^ ]]", " ")
    return F.transform(
        F.split(normalized, r"\) ?\) ?,"),
        lambda part: F.transform(F.split(part, r"\) ?,"), parse_ring),
    )


def to_multipolygon_wkt(polygons: Column) -> Column:
    """Serialize polygons as ``MULTIPOLYGON`` WKT. Coordinates round-trip exactly."""

    def format_list(items: Column, format_item) -> Column:
        return F.concat(
            F.lit("("), F.array_join(F.transform(items, format_item), ","), F.lit(")")
        )

    def format_ring(vertices: Column) -> Column:
        return format_list(
            vertices,
            lambda v: F.concat_ws(" ", v["x"].cast("string"), v["y"].cast("string")),
        )

    return F.concat(
        F.lit("MULTIPOLYGON"),
        format_list(polygons, lambda rings: format_list(rings, format_ring)),
    )
