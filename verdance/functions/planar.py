"""Planar geometry on arrays of directed edges ``(x1, y1, x2, y2)``, oriented with the interior on the left."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")

COLLINEARITY_TOLERANCE = 1e-13
"""Collinearity tolerance in degrees, to allow for the rounding error of storing decimal coordinates as doubles."""


class BoundingBox(NamedTuple):
    """An axis-aligned bounding box with inclusive bounds."""

    xmin: Column
    ymin: Column
    xmax: Column
    ymax: Column

    @classmethod
    def of(cls, struct: Column | None = None) -> BoundingBox:
        """Build a bounding box from a struct's fields, or from top-level columns if no struct is given."""
        return cls(
            *(F.col(name) if struct is None else struct[name] for name in BBOX_COLUMNS)
        )

    def meets(self, other: BoundingBox) -> Column:
        """Return whether the two boxes intersect."""
        overlaps_x = (self.xmin <= other.xmax) & (other.xmin <= self.xmax)
        return overlaps_x & (self.ymin <= other.ymax) & (other.ymin <= self.ymax)


class Edge(NamedTuple):
    """A line segment defined by its endpoints. A point is represented by identical endpoints."""

    x1: Column
    y1: Column
    x2: Column
    y2: Column

    @classmethod
    def of(cls, struct: Column) -> Edge:
        """Build an edge from a struct element of an edge array."""
        return cls(*(struct[name] for name in cls._fields))

    def box(self) -> BoundingBox:
        """Return the edge's bounding box."""
        xs, ys = (self.x1, self.x2), (self.y1, self.y2)
        return BoundingBox(F.least(*xs), F.least(*ys), F.greatest(*xs), F.greatest(*ys))

    def turn(self, x: Column, y: Column) -> Column:
        """Return the cross product with the point (twice the signed triangle area), positive if it is on the left."""
        return (self.x2 - self.x1) * (y - self.y1) - (self.y2 - self.y1) * (x - self.x1)

    def slack(self) -> Column:
        """Return the largest absolute cross product at which a point still counts as collinear."""
        return (
            F.abs(self.x2 - self.x1) + F.abs(self.y2 - self.y1)
        ) * COLLINEARITY_TOLERANCE

    def is_east_of(self, x: Column, y: Column) -> Column:
        """Return whether a ray cast due east from the point crosses the edge."""
        ends_above = self.y2 > y
        return ((self.y1 > y) != ends_above) & ((self.turn(x, y) > 0) == ends_above)

    def holds(self, x: Column, y: Column) -> Column:
        """Return whether the point lies on the edge."""
        return self.box().meets(BoundingBox(x, y, x, y)) & (
            F.abs(self.turn(x, y)) <= self.slack()
        )

    def line_meets(self, other: Edge) -> Column:
        """Return whether the other edge intersects the infinite line through this one."""
        cross_products = (self.turn(other.x1, other.y1), self.turn(other.x2, other.y2))
        tolerance = self.slack()
        return (F.least(*cross_products) <= tolerance) & (
            F.greatest(*cross_products) >= -tolerance
        )

    def touches(self, other: Edge) -> Column:
        """Return whether the two edges intersect, including at their endpoints."""
        return (
            self.box().meets(other.box())
            & self.line_meets(other)
            & other.line_meets(self)
        )


def compute_bounds(xs: Column, ys: Column) -> dict[str, Column]:
    """Compute the bounding box of arrays of x and y coordinates, keyed by column name."""
    return dict(
        xmin=F.array_min(xs),
        ymin=F.array_min(ys),
        xmax=F.array_max(xs),
        ymax=F.array_max(ys),
    )


def ring_edges(ring: Column) -> Column:
    """Return the edges between a ring's consecutive vertices, dropping zero-length edges."""
    n_edges = F.size(ring) - 1
    edges = F.zip_with(
        F.slice(ring, 1, n_edges), F.slice(ring, 2, n_edges), edge_between
    )
    return F.filter(
        edges, lambda edge: (edge["x1"] != edge["x2"]) | (edge["y1"] != edge["y2"])
    )


def edge_between(start: Column, end: Column) -> Column:
    """Build an edge struct from two vertices."""
    return F.struct(
        start["x"].alias("x1"),
        start["y"].alias("y1"),
        end["x"].alias("x2"),
        end["y"].alias("y2"),
    )


def signed_area(edges: Column) -> Column:
    """Compute the signed area, negative for clockwise edges. Uses the first vertex as origin to preserve precision."""
    first_edge = Edge.of(F.get(edges, 0))
    return (
        F.aggregate(
            edges,
            F.lit(0.0),
            lambda acc, edge: acc + Edge.of(edge).turn(first_edge.x1, first_edge.y1),
        )
        / 2
    )


def count_ray_crossings(edges: Column, x: Column, y: Column) -> Column:
    """Count the edges crossed by a ray cast due east from the point."""
    return F.size(F.filter(edges, lambda edge: Edge.of(edge).is_east_of(x, y)))


def contains_point(edges: Column, x: Column, y: Column) -> Column:
    """Test point-in-polygon using the even-odd rule. The result is unspecified for points on the boundary."""
    return count_ray_crossings(edges, x, y) % 2 == 1


def is_on_boundary(edges: Column, x: Column, y: Column) -> Column:
    """Return whether the point lies on any of the edges."""
    return F.exists(edges, lambda edge: Edge.of(edge).holds(x, y))


def covers_point(edges: Column, x: Column, y: Column) -> Column:
    """Return whether the point is inside the shape or on its boundary."""
    return contains_point(edges, x, y) | is_on_boundary(edges, x, y)


def winds_once_around(edges: Column, x: Column, y: Column) -> Column:
    """Return whether a closed ring winds once around the point without reversing, which proves the ring is simple."""

    def orientation(struct: Column) -> Column:
        edge = Edge.of(struct)
        cross_product = edge.turn(x, y)
        tolerance = edge.slack()
        return (
            F.when(cross_product > tolerance, 1)
            .when(cross_product < -tolerance, -1)
            .otherwise(0)
        )

    net_orientation = F.abs(
        F.aggregate(edges, F.lit(0), lambda acc, edge: acc + orientation(edge))
    )
    return (net_orientation == F.size(edges)) & (count_ray_crossings(edges, x, y) == 1)


def all_rings_have_area(rings: Column) -> Column:
    """Return whether every closed ring of edges has non-zero area, within tolerance."""
    return F.forall(
        rings, lambda ring: F.abs(signed_area(ring)) > COLLINEARITY_TOLERANCE
    )


def rings_are_valid_and_disjoint(polygons: Column) -> Column:
    """Return whether closed rings of edges, grouped by polygon, are valid and pairwise disjoint.

    Each edge must intersect only itself and its two neighbours, each hole must lie inside its own shell and no other
    ring, and no shell may lie inside another ring. This compares all pairs of edges, so the cost is quadratic.
    """
    rings = F.flatten(polygons)
    edges = F.flatten(rings)

    def intersects_only_neighbours(edge: Column) -> Column:
        return (
            F.size(F.filter(edges, lambda other: Edge.of(edge).touches(Edge.of(other))))
            == 3
        )

    def has_valid_nesting(polygon: Column) -> Column:
        def enclosing_rings(ring: Column) -> Column:
            return F.filter(
                rings,
                lambda other: (other != ring)
                & contains_point(other, ring[0]["x1"], ring[0]["y1"]),
            )

        return F.forall(
            polygon,
            lambda ring: enclosing_rings(ring)
            == F.array_except(F.slice(polygon, 1, 1), F.array(ring)),
        )

    return F.when(
        all_rings_have_area(rings),
        F.forall(edges, intersects_only_neighbours)
        & F.forall(polygons, has_valid_nesting),
    )


def boundary_intersects(boundary: Column, edges: Column, bbox: BoundingBox) -> Column:
    """Return whether any edge of ``boundary`` intersects the shape defined by ``edges`` and ``bbox``."""

    def intersects_shape(struct: Column) -> Column:
        edge = Edge.of(struct)
        intersects_edge = F.exists(edges, lambda other: edge.touches(Edge.of(other)))
        return edge.box().meets(bbox) & (
            contains_point(edges, edge.x1, edge.y1) | intersects_edge
        )

    return F.exists(boundary, intersects_shape)


def shapes_intersect(first: Column, second: Column) -> Column:
    """Return whether two shapes intersect. Each is a struct with ``edges`` and bounding box fields."""
    contains_vertex = F.exists(
        second["edges"],
        lambda edge: contains_point(first["edges"], edge["x1"], edge["y1"]),
    )
    return (
        boundary_intersects(first["edges"], second["edges"], BoundingBox.of(second))
        | contains_vertex
    )


def intersection_area(first: Column, second: Column) -> Column:
    """Compute the intersection area of two shapes directly from their edges.

    A shape is the signed sum of the trapezoids below its edges, so the intersection is a signed sum over edge pairs.
    After cancellation, each pair contributes half the area between its two edges over their shared x range.
    """

    def signed_area_between(edge_a: Edge, edge_b: Edge) -> Column:
        bbox_a, bbox_b = edge_a.box(), edge_b.box()
        west = F.greatest(bbox_a.xmin, bbox_b.xmin)
        east = F.least(bbox_a.xmax, bbox_b.xmax)

        def vertical_gap(x: Column) -> Column:
            rise_a, rise_b = (
                (e.y2 - e.y1) * ((x - e.x1) / (e.x2 - e.x1)) for e in (edge_a, edge_b)
            )
            return (edge_a.y1 - edge_b.y1) + (rise_a - rise_b)

        def mean_distance(west_gap: Column, east_gap: Column) -> Column:
            abs_sum = F.abs(west_gap) + F.abs(east_gap)
            return (
                F.when(west_gap * east_gap >= 0, abs_sum).otherwise(
                    (west_gap * west_gap + east_gap * east_gap) / abs_sum
                )
                / 2
            )

        distance = F.zip_with(
            F.array(vertical_gap(west)), F.array(vertical_gap(east)), mean_distance
        )[0]
        sign = F.signum(edge_a.x2 - edge_a.x1) * F.signum(edge_b.x2 - edge_b.x1)
        return F.when(west < east, sign * (east - west) * distance).otherwise(0.0)

    def add_pair_areas(total: Column, edge: Column) -> Column:
        return F.aggregate(
            second,
            total,
            lambda acc, other: acc + signed_area_between(Edge.of(edge), Edge.of(other)),
        )

    return F.aggregate(first, F.lit(0.0), add_pair_areas) / -2
