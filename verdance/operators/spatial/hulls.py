"""Convex hull aggregation for arbitrarily large groups of shapes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.functions import planar
from verdance.scaling.staging import with_columns_no_pushdown

_NUM_SALT_BUCKETS = 1024
_RING_TYPE = "array<struct<x: double, y: double>>"

Point = tuple[float, float]


def convex_hulls(shapes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the convex ``hull`` of each group's ``shape`` values, in the same format (edges and bounds).

    Aggregation runs in two stages: each group is salted into buckets, then only the vertices of the partial hulls
    are merged.
    """
    hull_agg = F.arrow_udf(_hull_rings, _RING_TYPE)(F.flatten(F.collect_list("ring")))
    vertices = F.transform(
        "shape.edges",
        lambda edge: F.struct(edge["x1"].alias("x"), edge["y1"].alias("y")),
    )
    salted = shapes.withColumns(
        {
            "ring": vertices,
            "share": F.pmod(F.xxhash64("shape"), F.lit(_NUM_SALT_BUCKETS)),
        }
    )
    rings = (
        salted.groupBy(*keys, "share")
        .agg(hull_agg.alias("ring"))
        .groupBy(*keys)
        .agg(hull_agg.alias("ring"))
    )
    bounds = planar.compute_bounds(F.col("ring.x"), F.col("ring.y"))
    hull_fields = {"edges": planar.ring_edges(F.col("ring")), **bounds}
    return with_columns_no_pushdown(
        rings,
        hull=F.struct(*(value.alias(name) for name, value in hull_fields.items())),
    ).drop("ring")


def _hull_rings(point_sets: pa.Array) -> pa.Array:
    def compute_hull(vertices: list[dict]) -> list[Point]:
        points = sorted({(vertex["x"], vertex["y"]) for vertex in vertices})
        return _half_hull(points)[:-1] + _half_hull(reversed(points))

    return pa.array(
        [compute_hull(vertices) for vertices in point_sets.to_pylist()], point_sets.type
    )


def _half_hull(points: Iterable[Point]) -> list[Point]:
    """Compute the lower or upper hull of sorted points using Andrew's monotone chain algorithm."""
    chain: list[Point] = []
    for x, y in points:
        while len(chain) > 1:
            (x1, y1), (x2, y2) = chain[-2:]
            if (x2 - x1) * (y - y1) > (y2 - y1) * (x - x1):
                break
            chain.pop()
        chain.append((x, y))
    return chain
