"""Parse and repair WKT geometries, and extract the active fields, points and grid cells from the map layers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import planar, wkt
from verdance.functions.keys import wrs_cell_id
from verdance.functions.planar import BBOX_COLUMNS
from verdance.functions.text import null_if_empty
from verdance.kernels.outline import repair
from verdance.operators.spatial.validity import find_valid_outlines
from verdance.scaling.lookup import lookup_join
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    ensure_min_partitions,
    materialize_and_measure,
)

FIELD_LAYERS = ("sites", "production_fields")
POINT_LAYER = "points"
LIVE_FLAG = "F"
SHAPE_COLUMNS = ("edges", *BBOX_COLUMNS)
"""The columns required by spatial joins."""

_MAX_PAIRWISE_VERTICES = 100
# Up to this many vertices, validating in Python is faster than starting a join. Both give the same result.
_JOIN_VERTEX_THRESHOLD = 4096
_VERTEX_TYPE = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_REPAIR_RESULT_TYPE = pa.struct(
    [
        ("was_valid", pa.bool_()),
        ("polygons", pa.list_(pa.list_(pa.list_(_VERTEX_TYPE)))),
    ]
)


def parse_geometries(layer: DataFrame) -> DataFrame:
    """Parse the WKT in ``geom``, adding the geometry type (``kind``), raw coordinates (``written``) and bounds."""
    geom = F.col("geom")
    raw_polygons = F.when(
        F.col("kind").isin(*wkt.SUPPORTED_GEOMETRY_TYPES), wkt.parse_wkt_polygons(geom)
    )
    parsed = layer.withColumn("kind", wkt.wkt_geometry_type(geom)).withColumn(
        "written", raw_polygons
    )
    vertices = F.flatten(F.flatten("written"))
    return parsed.withColumns(planar.compute_bounds(vertices["x"], vertices["y"]))


def with_shapes(layer: DataFrame) -> DataFrame:
    """Add the repaired geometry of each ``geom``: ``polygons``, ``edges``, bounds, ``area`` and ``was_valid``.

    Repair closes open rings, fills rings by the even-odd rule, unions polygons and drops zero-area parts.
    A point has a single zero-length edge. ``edges`` is null for a row without a usable geometry.

    Valid outlines whose rings do not touch are validated natively in Spark: inline if they are small or star-shaped,
    otherwise with an edge self-join. Only the rest go to a Python UDF. The parsed layer is materialized eagerly.
    """
    bbox = planar.BoundingBox.of()
    repair_result = F.col("_fix")
    is_finite = (bbox.xmax - bbox.xmin) + (bbox.ymax - bbox.ymin) < float("inf")
    parsed = parse_geometries(ensure_min_partitions(layer)).withColumns(
        {
            "_is_point": is_finite & (F.col("kind") == "POINT"),
            "_is_area": is_finite & (F.col("kind") != "POINT"),
        }
    )
    repair_udf = F.arrow_udf(
        _repair_batch, f"was_valid boolean, polygons {wkt.POLYGONS_TYPE}"
    )
    is_simple = F.col("_simple").isNotNull()
    point = F.col("written")[0][0][0]
    boundary = F.flatten(F.transform(F.flatten("polygons"), planar.ring_edges))
    shapes = (
        _with_simple_polygons(parsed)
        .withColumn(
            "_fix", repair_udf(F.when(F.col("_is_area") & ~is_simple, F.col("written")))
        )
        .withColumn(
            "polygons",
            F.coalesce(
                "_simple",
                F.when(
                    F.size(repair_result["polygons"]) > 0, repair_result["polygons"]
                ),
            ),
        )
        .withColumn(
            "was_valid",
            F.coalesce(
                is_simple | F.col("_is_point") | repair_result["was_valid"],
                F.lit(False),
            ),
        )
        .withColumn(
            "edges",
            F.when(
                F.col("_is_point"), F.array(planar.edge_between(point, point))
            ).otherwise(boundary),
        )
        .select(*layer.columns, "kind", "written", "polygons", "was_valid", "edges")
    )
    area = F.when(F.col("polygons").isNotNull(), planar.signed_area(F.col("edges")))
    bounds = planar.compute_bounds(F.col("edges.x1"), F.col("edges.y1"))
    return with_columns_no_pushdown(shapes, area=area, edges=F.col("edges"), **bounds)


def is_active_field() -> Column:
    """Return whether a row belongs to a field layer and is not marked as deleted."""
    return F.col("layer").isin(*FIELD_LAYERS) & (F.col("deleted") == LIVE_FLAG)


def live_fields(field_shapes: DataFrame) -> DataFrame:
    """Return the active fields that have an area, with their repaired geometries."""
    return with_shapes(field_shapes.filter(is_active_field())).filter(
        F.col("area").isNotNull()
    )


def fallback_field_points(field_shapes: DataFrame) -> DataFrame:
    """Return ``field_id`` and the shape columns of the points that represent fields without an outline."""
    parsed = parse_geometries(
        field_shapes.filter(F.col("layer") == POINT_LAYER)
    ).filter(F.col("kind") == "POINT")
    point = F.col("written")[0][0][0]
    return parsed.select(
        "field_id",
        F.array(planar.edge_between(point, point)).alias("edges"),
        *BBOX_COLUMNS,
    )


def with_cell_ids(grid_cells: DataFrame) -> DataFrame:
    """Return ``grid_system``, ``cell_id`` and ``geom`` for every grid row; the ID is null if it cannot be derived."""
    grid_system = F.col("grid_system")
    cell_id = F.when(
        grid_system == "wrs", wrs_cell_id(F.col("wrs_path"), F.col("wrs_row"))
    ).when(grid_system == "mgrs", null_if_empty(F.col("mgrs_tile")))
    return grid_cells.select("grid_system", cell_id.alias("cell_id"), "geom")


def repair_fields(field_shapes: DataFrame) -> DataFrame:
    """Repair all fields, including deleted ones, labelling each ``valid`` (WKT unchanged), ``repaired`` or ``no_shape``."""
    shapes = with_shapes(
        field_shapes.filter(F.col("layer").isin(*FIELD_LAYERS)).select(
            "field_id", "geom"
        )
    )
    polygons = F.col("polygons")
    was_valid = F.col("was_valid")
    return shapes.select(
        "field_id",
        F.when(polygons.isNull(), "no_shape")
        .when(was_valid, "valid")
        .otherwise("repaired")
        .alias("status"),
        F.when(polygons.isNotNull() & was_valid, F.col("geom"))
        .otherwise(wkt.to_multipolygon_wkt(polygons))
        .alias("fixed_geom"),
        F.array_size(polygons).alias("n_polygons"),
        "area",
    )


def parse_map_layers(
    field_shapes: DataFrame, countries: DataFrame, grid_cells: DataFrame
) -> DataFrame:
    """Parse all map layers into one table with polygon, ring and vertex counts. Nothing is repaired or dropped."""
    layers = (
        field_shapes.select(
            "layer", F.col("field_id").cast("string").alias("feature"), "geom"
        )
        .union(countries.select(F.lit("countries"), "iso_code", "geom"))
        .union(with_cell_ids(grid_cells))
    )
    is_point = F.col("kind") == "POINT"
    rings = F.flatten("written")
    counts = {
        "n_polygons": F.when(is_point, 0).otherwise(F.array_size("written")),
        "n_rings": F.when(is_point, 0).otherwise(F.array_size(rings)),
        "n_vertices": F.array_size(F.flatten(rings)),
    }
    return parse_geometries(ensure_min_partitions(layers)).withColumns(counts)


def _with_simple_polygons(parsed: DataFrame) -> DataFrame:
    """Add ``_simple``: the polygons oriented with the interior on the left, or null if Spark cannot prove them valid."""
    rings = F.flatten("written")
    edges = F.col("_edges")
    is_closed = F.col("_is_area") & F.forall(
        rings, lambda ring: ring[0] == F.element_at(ring, -1)
    )
    with_edges = with_columns_no_pushdown(
        parsed,
        _edges=F.when(
            is_closed,
            F.transform(
                "written", lambda polygon: F.transform(polygon, planar.ring_edges)
            ),
        ),
        _x=_array_mean(rings[0]["x"]),
        _y=_array_mean(rings[0]["y"]),
    )

    def orient_polygon(polygon: Column, polygon_index: Column) -> Column:
        def orient_ring(ring: Column, ring_index: Column) -> Column:
            is_anticlockwise = planar.signed_area(edges[polygon_index][ring_index]) > 0
            return F.when(is_anticlockwise == (ring_index == 0), ring).otherwise(
                F.reverse(ring)
            )

        return F.transform(polygon, orient_ring)

    is_star_shaped = (F.size(rings) == 1) & planar.winds_once_around(
        edges[0][0], F.col("_x"), F.col("_y")
    )
    has_many_vertices = F.size(F.flatten(rings)) > _MAX_PAIRWISE_VERTICES
    is_proven_valid = is_star_shaped | (
        ~has_many_vertices & planar.rings_are_valid_and_disjoint(edges)
    )
    needs_join_check = (
        ~F.col("_is_proven")
        & has_many_vertices
        & planar.all_rings_have_area(F.flatten(edges))
    )
    checked = with_columns_no_pushdown(
        with_edges, _is_proven=F.coalesce(is_proven_valid, F.lit(False))
    )
    keyed = with_columns_no_pushdown(
        checked, _outline=F.when(needs_join_check, F.sha2("geom", 256))
    )
    simple_polygons = F.when(
        F.col("_is_proven") | F.isnotnull("_outline"),
        F.transform("written", orient_polygon),
    )
    oriented = keyed.withColumn("_simple", simple_polygons).withColumn(
        "_edges", F.when(F.isnotnull("_outline"), edges)
    )
    n_pending_edges = F.coalesce(
        F.sum(F.array_size(F.flatten(F.flatten(edges)))), F.lit(0)
    )
    materialized, metrics = materialize_and_measure(
        oriented.drop("_x", "_y"), as_dealt=True, n_open=n_pending_edges
    )
    if metrics["n_open"] <= _JOIN_VERTEX_THRESHOLD:
        return materialized
    pending_outlines = materialized.selectExpr(
        "_outline AS outline", "_edges AS polygons"
    ).dropna()
    valid_outlines = find_valid_outlines(pending_outlines).selectExpr(
        "outline AS _outline", "true AS _by_join"
    )
    joined = lookup_join(materialized, valid_outlines, ["_outline"], "left")
    return joined.withColumn(
        "_simple", F.when(F.col("_is_proven") | F.col("_by_join"), F.col("_simple"))
    )


def _array_mean(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x) / F.array_size(
        values
    )


def _repair_batch(outlines: pa.Array) -> pa.Array:
    def repair_outline(polygons: list | None) -> tuple | None:
        return polygons and repair(
            [[[(v["x"], v["y"]) for v in ring] for ring in rings] for rings in polygons]
        )

    return pa.array(
        [repair_outline(polygons) for polygons in outlines.to_pylist()],
        _REPAIR_RESULT_TYPE,
    )
