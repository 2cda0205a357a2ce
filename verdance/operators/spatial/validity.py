"""Validate outlines with many vertices by self-joining their edges on a grid instead of comparing all pairs.

Each outline gets its own grid, with bins the size of its mean edge. Longer edges are split into segments of
that size, so an outline produces only a few rows per vertex regardless of its shape.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions.planar import COLLINEARITY_TOLERANCE, Edge
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import with_columns_no_pushdown, repartition_by_keys

# Segment padding as a fraction of a bin, so that touching edges always share a bin despite rounding errors.
_PADDING = 0.01


def find_valid_outlines(outlines: DataFrame) -> DataFrame:
    """Return the ``outline`` keys whose closed rings are valid and do not touch each other.

    ``polygons`` holds the edges of each ring of each polygon, and every ring must have a non-zero area. An edge may
    touch only its two adjacent edges. A hole must lie inside its own shell and outside that shell's other holes.
    Polygons must not overlap, although one may lie inside another's hole. Rows are deduplicated by key first.
    """
    edges = LookupTable(
        _binned_edges(outlines.dropDuplicates(["outline"])),
        ["outline", "bin_y", "bin_x"],
    )
    repartitioned = repartition_by_keys(
        edges.table, "outline", "edge.ring", "edge.number"
    )
    left, right = F.col("one"), F.col("edge")
    index_distance = F.abs(left["number"] - right["number"])
    are_adjacent = (left["ring"] == right["ring"]) & (
        (index_distance <= 1) | (index_distance == left["n_edges"] - 1)
    )
    pairs = edges.join(repartitioned.withColumnRenamed("edge", "one"))
    touching = pairs.filter(
        ~are_adjacent & Edge.of(left).touches(Edge.of(right))
    ).select("outline", F.lit(False))
    results = (
        _check_ring_nesting(repartitioned)
        .union(touching)
        .groupBy("outline")
        .agg(F.bool_and("is_sound").alias("is_sound"))
    )
    return results.filter("is_sound").select("outline")


def _binned_edges(outlines: DataFrame) -> DataFrame:
    """Return one row per ``edge`` and bin it crosses, with the edge's index in the outline and its starting grid row."""
    all_edges = F.flatten(F.flatten("polygons"))
    segment_index = F.col("piece")
    n_segments = F.col("n_pieces")

    def bin_size(axis: str) -> Column:
        total_length = F.aggregate(
            all_edges,
            F.lit(0.0),
            lambda acc, e: acc + F.abs(e[f"{axis}2"] - e[f"{axis}1"]),
        )
        return F.greatest(
            total_length / F.size(all_edges), F.lit(COLLINEARITY_TOLERANCE / _PADDING)
        )

    def grid_position(axis: str, endpoint: int) -> Column:
        return (F.col(f"{axis}{endpoint}") - F.col(f"origin.{axis}1")) / F.col(
            f"bin_{axis}"
        )

    def grid_delta(axis: str) -> Column:
        return grid_position(axis, 2) - grid_position(axis, 1)

    def explode_bins(axis: str) -> Column:
        endpoints = [
            grid_position(axis, 1)
            + grid_delta(axis) * (segment_index + offset) / n_segments
            for offset in (0, 1)
        ]
        return F.explode(
            F.sequence(
                F.floor(F.least(*endpoints) - _PADDING),
                F.floor(F.greatest(*endpoints) + _PADDING),
            )
        )

    grid_cols = ("outline", "bin_y", "bin_x", "origin")
    edges = (
        with_columns_no_pushdown(
            outlines,
            bin_y=bin_size("y"),
            bin_x=bin_size("x"),
            origin=F.col("polygons")[0][0][0],
        )
        .select(*grid_cols, F.posexplode("polygons").alias("polygon", "rings"))
        .select(*grid_cols, "polygon", F.posexplode("rings").alias("place", "edges"))
        .select(
            *grid_cols,
            "polygon",
            "place",
            F.size("edges").alias("n_edges"),
            F.posexplode("edges").alias("number", "e"),
        )
        .select("*", "e.*")
    )
    ring = F.struct("polygon", "place").alias("ring")
    start_row = F.floor(grid_position("y", 1)).alias("first_line")
    return (
        edges.withColumn(
            "edge", F.struct(*Edge._fields, ring, "number", "n_edges", start_row)
        )
        .withColumn(
            "n_pieces",
            F.greatest(
                F.ceil(F.abs(grid_delta("y"))), F.ceil(F.abs(grid_delta("x"))), F.lit(1)
            ),
        )
        .withColumn("piece", F.explode(F.sequence(F.lit(0), n_segments - 1)))
        .withColumn("bin_y", explode_bins("y"))
        .withColumn("bin_x", explode_bins("x"))
        .select("outline", "bin_y", "bin_x", "edge")
    )


def _check_ring_nesting(binned_edges: DataFrame) -> DataFrame:
    """Check each ring's nesting (``is_sound``), using ray casting to find the rings that contain its first vertex."""
    edge = F.col("edge")
    ring = F.col("ring")
    other_ring = F.col("around")
    edges_by_row = binned_edges.drop("bin_x").distinct()
    first_edges = edges_by_row.filter(
        (edge["number"] == 0) & (F.col("bin_y") == edge["first_line"])
    )
    ray_origins = LookupTable(
        first_edges.select("outline", "bin_y", "edge.ring", "edge.x1", "edge.y1"),
        ["outline", "bin_y"],
    )
    crosses_ray = (edge["ring"] != ring) & Edge.of(edge).is_east_of(
        F.col("x1"), F.col("y1")
    )
    ring_pairs = ray_origins.join(edges_by_row).groupBy(
        "outline", "ring", edge["ring"].alias("around")
    )
    depth = (
        F.when(~F.col("is_inside"), 0).when(other_ring["place"] == 0, 1).otherwise(-1)
    )
    own_depth = F.when(other_ring["polygon"] == ring["polygon"], depth)
    expected_depth = F.least(ring["place"], F.lit(1))
    return (
        ring_pairs.agg((F.count_if(crosses_ray) % 2 == 1).alias("is_inside"))
        .groupBy("outline", "ring")
        .agg(
            (
                (F.sum(depth) == expected_depth) & (F.sum(own_depth) == expected_depth)
            ).alias("is_sound")
        )
        .drop("ring")
    )
