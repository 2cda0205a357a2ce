"""Field topology: pairwise overlaps and contiguous blocks (connected components)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.functions import planar
from verdance.functions.planar import BoundingBox
from verdance.kernels.drainage import MIN_LEVEL
from verdance.operators.spatial.hulls import convex_hulls
from verdance.operators.spatial.shapes import SHAPE_COLUMNS
from verdance.operators.spatial.spatial_join import BoxIndex
from verdance.scaling.connectivity import (
    OUTLET,
    compute_minimax_levels,
    lowest_common_tier,
)
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import (
    with_columns_no_pushdown,
    materialize,
    repartition_by_keys,
)

_REGIONS_PER_DEGREE = 16
_FIELDS_PER_CHUNK = 16
_FULL_OVERLAP_RATIO = 1 - 1e-9


def overlapping_fields(fields: DataFrame, min_overlap_ratio: float = 0.01) -> DataFrame:
    """Return the pairs of fields whose intersection exceeds ``min_overlap_ratio`` of the smaller field's area.

    Geometries are deduplicated before comparison, so duplicates add no geometry computation.
    """
    digest = F.unhex(F.sha2(F.col("edges").cast("string"), 256)).alias("outline")
    hashed = materialize(
        fields.select("field_id", "layer", digest, "area", *SHAPE_COLUMNS)
    )
    outline_index = BoxIndex(
        hashed.groupBy("outline", "area", *SHAPE_COLUMNS).agg(
            F.count("*").alias("n_fields")
        )
    )
    overlap_area = planar.intersection_area(F.col("a.edges"), F.col("b.edges"))
    neighbour_pairs = with_columns_no_pushdown(
        outline_index.neighbours("outline"), overlap_area=overlap_area
    ).select(
        "a.outline",
        F.col("b.outline").alias("other"),
        F.least("a.area", "b.area").alias("smaller"),
        "overlap_area",
    )
    duplicate_pairs = outline_index.rows.filter(F.col("n_fields") > 1).select(
        "outline", "outline", "area", "area"
    )
    overlaps = neighbour_pairs.union(duplicate_pairs).filter(
        F.col("overlap_area") > F.col("smaller") * min_overlap_ratio
    )

    members = hashed.select("field_id", "layer", "outline")
    partners = lookup_join(members, overlaps, ["outline"]).select(
        F.col("other").alias("outline"),
        (F.col("other") == F.col("outline")).alias("is_copy"),
        F.struct("field_id", "layer").alias("partner"),
        "overlap_area",
        (F.col("overlap_area") / F.col("smaller")).alias("share"),
    )
    field_id = F.col("field_id")
    partner_id = F.col("partner.field_id")
    ratio = F.col("share")
    return (
        lookup_join(members, partners, ["outline"])
        .filter(~F.col("is_copy") | (field_id < partner_id))
        .select(
            F.least(field_id, partner_id).alias("field_a"),
            F.greatest(field_id, partner_id).alias("field_b"),
            "overlap_area",
            F.when(ratio > _FULL_OVERLAP_RATIO, 1.0)
            .otherwise(ratio)
            .alias("overlap_share"),
            (F.col("layer") == F.col("partner.layer")).alias("same_layer"),
        )
    )


def field_blocks(fields: DataFrame) -> DataFrame:
    """Label each field with the minimum ``field_id`` and size of its block (connected component of touching fields).

    Fields that contain the same point of a coarse lattice must intersect. They form one group (the ``pile`` column)
    and are never compared with each other, so a heavily overlapping area yields no more groups or group pairs than
    one that is simply fully covered.
    """
    members = materialize(
        with_columns_no_pushdown(
            fields.select("field_id", *SHAPE_COLUMNS), pile=_interior_lattice_point()
        )
    )
    extent = dict(
        xmin=F.min("xmin"), ymin=F.min("ymin"), xmax=F.max("xmax"), ymax=F.max("ymax")
    )
    aggregates = dict(extent, node=F.min("field_id"), n_fields=F.count("*"))
    tier = lowest_common_tier(
        *(_region_index(F.col(name)) for name in ("ymin", "xmin", "ymax", "xmax"))
    )
    groups = members.groupBy("pile").agg(
        *(value.alias(name) for name, value in aggregates.items())
    )
    groups = BoxIndex(groups.withColumn("tier", tier))

    component_ids = compute_minimax_levels(
        _links(_find_intersecting_groups(groups.neighbours("node"), members))
    )
    blocks = groups.rows.join(component_ids, "node", "left").withColumn(
        "block_id", F.coalesce("level", "node")
    )
    sizes = blocks.groupBy("block_id").agg(F.sum("n_fields").alias("n_fields"))
    with_sizes = lookup_join(blocks.select("pile", "block_id"), sizes, ["block_id"])
    return lookup_join(members.select("field_id", "pile"), with_sizes, ["pile"]).drop(
        "pile"
    )


def _interior_lattice_point() -> Column:
    """Return a grouping key that overlapping shapes are likely to share: the lattice point nearest the bounding box
    centre, on the coarsest lattice where that point lies inside the shape. Falls back to the first vertex.
    """
    box, edges = BoundingBox.of(), F.col("edges")
    max_spacing = F.pow(
        F.lit(2.0), F.floor(F.log2(F.least(box.xmax - box.xmin, box.ymax - box.ymin)))
    )

    def snap_centre(spacing: Column) -> Column:
        x, y = (
            F.rint((low + high) / 2 / spacing) * spacing
            for low, high in (box[0::2], box[1::2])
        )
        return F.struct(x.alias("x"), y.alias("y"))

    candidates = F.transform(
        F.transform(F.lit([1, 2, 4]), lambda divisor: max_spacing / divisor),
        snap_centre,
    )
    interior_points = F.filter(
        candidates, lambda point: planar.contains_point(edges, point["x"], point["y"])
    )
    vertex = F.struct(edges[0]["x1"].alias("x"), edges[0]["y1"].alias("y"))
    return F.coalesce(F.get(interior_points, 0), vertex).cast("string")


def _find_intersecting_groups(
    candidate_pairs: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the pairs of groups that have at least one pair of intersecting fields.

    The larger group is the probe side (``seeks``), and the smaller is split into chunks (``lot``). Testing the first
    chunk resolves all small groups and most large groups that intersect. For the remaining pairs, only fields that
    intersect the other group's convex hull are compared.
    """
    a, b, pair_key = F.col("a"), F.col("b"), ["pair"]
    is_a_larger = a["n_fields"] >= b["n_fields"]
    sides = ((a, is_a_larger), (b, ~is_a_larger))
    roles = (
        F.struct(side["pile"].alias("pile"), is_probe.alias("seeks"))
        for side, is_probe in sides
    )
    n_chunks = F.ceil(F.least(a["n_fields"], b["n_fields"]) / _FIELDS_PER_CHUNK)
    keyed_pairs = candidate_pairs.withColumns(
        {"pair": F.array(a["node"], b["node"]), "n_lots": n_chunks}
    )
    pair_lookup = LookupTable(
        keyed_pairs.select("*", F.inline(F.array(*roles))),
        ["pile"],
        n_crowded=F.count_if(F.col("n_lots") > 1),
    )
    outlines = members.groupBy("pile", F.struct(*SHAPE_COLUMNS).alias("shape")).agg(
        F.min("field_id").alias("field_id")
    )
    pair_members = pair_lookup.join(
        repartition_by_keys(outlines, "field_id")
    ).withColumn("lot", F.pmod(F.xxhash64("field_id"), "n_lots"))

    matches = _meeting(pair_members.filter(F.col("seeks") | (F.col("lot") == 0)))
    if pair_lookup.facts["n_crowded"]:
        resolved = LookupTable(matches, pair_key)
        unresolved = materialize(
            resolved.join(pair_members.filter(F.col("n_lots") > 1), "left_anti")
        )
        hulls = convex_hulls(unresolved, [*pair_key, "seeks"]).select(
            *pair_key, (~F.col("seeks")).alias("seeks"), "hull"
        )
        candidates = lookup_join(unresolved, hulls, [*pair_key, "seeks"]).filter(
            _intersects(F.col("hull"))
        )
        matches = resolved.table.union(_meeting(candidates))
    return matches.select("a", "b")


def _meeting(pair_members: DataFrame) -> DataFrame:
    """Return the pairs of groups in which a probe-side field intersects a field in any chunk of the other side."""
    chunks = (
        pair_members.filter(~F.col("seeks"))
        .groupBy("pair", "lot")
        .agg(F.collect_list("shape").alias("partners"))
    )
    joined = lookup_join(pair_members.filter("seeks"), chunks.drop("lot"), ["pair"])
    return (
        joined.filter(F.exists("partners", _intersects))
        .select("pair", "a", "b")
        .distinct()
    )


def _intersects(other: Column) -> Column:
    shape = F.col("shape")
    return BoundingBox.of(shape).meets(BoundingBox.of(other)) & planar.shapes_intersect(
        shape, other
    )


def _region_index(degrees: Column) -> Column:
    return F.floor(
        (F.least(F.greatest(degrees, F.lit(-180.0)), F.lit(180.0)) + 180)
        * _REGIONS_PER_DEGREE
    )


def _links(intersecting_pairs: DataFrame) -> DataFrame:
    """Build a minimum-weight edge for each pair, and an edge from each of its groups to the outlet, weighted by ID."""

    def build_edge(
        src: tuple[Column, Column], dst: tuple[Column, Column], weight: Column
    ) -> Column:
        values = zip((*src, *dst, weight), ("a", "a_tier", "b", "b_tier", "weight"))
        return F.struct(*(value.alias(name) for value, name in values))

    a, b = ((F.col(side)["node"], F.col(side)["tier"]) for side in "ab")
    outlet = (F.lit(OUTLET), F.lit(0))
    return intersecting_pairs.select(
        _region_index(F.greatest("a.ymin", "b.ymin")).alias("region_y"),
        _region_index(F.greatest("a.xmin", "b.xmin")).alias("region_x"),
        F.inline(
            F.array(
                build_edge(a, b, F.lit(MIN_LEVEL)),
                build_edge(a, outlet, a[0]),
                build_edge(b, outlet, b[0]),
            )
        ),
    )
