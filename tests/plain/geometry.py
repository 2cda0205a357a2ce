"""Exact planar geometry using trapezoidal decomposition at the x coordinate of every vertex and edge intersection."""

from __future__ import annotations

import re
from collections import defaultdict
from fractions import Fraction
from itertools import combinations, pairwise


def parse_wkt(text: str | None) -> list | None:
    """Parse WKT into polygons of rings of exact vertices. Return None unless it is a complete polygon or multipolygon."""
    if (
        not text
        or "POLYGON" not in text.upper()
        or not 0 < text.count("(") == text.count(")")
    ):
        return None
    return [
        [
            [tuple(map(Fraction, pair.split())) for pair in ring.split(",")]
            for ring in re.findall(r"\(([^()]+)\)", part)
        ]
        for part in re.findall(r"\(\s*(\([^()]+\)(?:\s*,\s*\([^()]+\))*)\s*\)", text)
    ]


def to_wkt(polygons: list) -> str:
    def format_ring(ring: list) -> str:
        return "(" + ",".join(f"{float(x)!r} {float(y)!r}" for x, y in ring) + ")"

    return (
        "MULTIPOLYGON("
        + ",".join("(" + ",".join(map(format_ring, rings)) + ")" for rings in polygons)
        + ")"
    )


def box_wkt(west: float, south: float, east: float, north: float) -> str:
    return f"POLYGON(({west} {south},{east} {south},{east} {north},{west} {north},{west} {south}))"


def decompose_into_trapezoids(*shapes: list) -> list[list[tuple]]:
    """Decompose the intersection of all shapes into trapezoids with vertices in anticlockwise order."""
    edges = [
        (min(a, b), max(a, b), (shape_id, part_id))
        for shape_id, polygons in enumerate(shapes)
        for part_id, rings in enumerate(polygons)
        for ring in rings
        for a, b in pairwise([*ring, ring[0]])
        if a[0] != b[0]
    ]
    slab_bounds = {point[0] for a, b, _ in edges for point in (a, b)}
    slab_bounds |= {
        point[0]
        for e, f in combinations(edges, 2)
        for point in _intersection_points(e[:2], f[:2])
    }
    trapezoids = []
    for west, east in pairwise(sorted(slab_bounds)):
        active_edges = sorted(
            (_interpolate_y(a, b, west), _interpolate_y(a, b, east), part_key)
            for a, b, part_key in edges
            if a[0] <= west < b[0]
        )
        covering_parts = set()
        for lower, upper in pairwise(active_edges):
            covering_parts ^= {lower[2]}
            if (
                len({shape_id for shape_id, _ in covering_parts}) == len(shapes)
                and lower[:2] != upper[:2]
            ):
                trapezoids.append(
                    [
                        (west, lower[0]),
                        (east, lower[1]),
                        (east, upper[1]),
                        (west, upper[0]),
                    ]
                )
    return trapezoids


def intersection_area(*shapes: list) -> Fraction:
    """Return the area of the intersection of all shapes."""
    return sum(
        (
            (b[0] - a[0]) * (c[1] - b[1] + d[1] - a[1]) / 2
            for a, b, c, d in decompose_into_trapezoids(*shapes)
        ),
        Fraction(0),
    )


def convex_pieces_intersect(first: list, second: list) -> bool:
    """Return whether two lists of convex polygons share a point, using the separating axis test on each pair."""

    def has_separating_edge(polygon: list, other: list) -> bool:
        return any(
            all(_cross_product(a, b, point) < 0 for point in other)
            for a, b in pairwise([*polygon, polygon[0]])
        )

    return any(
        not has_separating_edge(left, right) and not has_separating_edge(right, left)
        for left in first
        for right in second
    )


def is_valid(polygons: list) -> bool:
    """Return whether the polygons satisfy the OGC Simple Features validity rules, checking each in turn."""
    deduplicated = [
        [[a for a, b in pairwise(ring) if a != b] for ring in rings]
        for rings in polygons
    ]
    if any(ring[0] != ring[-1] for rings in polygons for ring in rings):
        return False
    if any(len(ring) < 3 for rings in deduplicated for ring in rings):
        return False
    edges = [
        (part_id, ring_id, edge_id, len(ring), edge)
        for part_id, rings in enumerate(deduplicated)
        for ring_id, ring in enumerate(rings)
        for edge_id, edge in enumerate(pairwise([*ring, ring[0]]))
    ]
    touch_graphs = defaultdict(set)
    for e, f in combinations(edges, 2):
        shared_points = _intersection_points(e[4], f[4])
        if len(shared_points) > 1 or (
            shared_points and e[:2] == f[:2] and f[2] - e[2] not in (1, e[3] - 1)
        ):
            return False
        if shared_points and e[0] == f[0] and e[1] != f[1]:
            touch_graphs[e[0]] |= {(e[1], *shared_points), (f[1], *shared_points)}
    for graph_edges in touch_graphs.values():
        nodes = {node for graph_edge in graph_edges for node in graph_edge}
        if len(graph_edges) != len(nodes) - len(components(nodes, graph_edges)):
            return False
    areas = [
        intersection_area([[shell]])
        - sum(intersection_area([[hole]]) for hole in holes)
        for shell, *holes in deduplicated
    ]
    return all(
        area == intersection_area([rings]) > 0
        for area, rings in zip(areas, deduplicated)
    ) and sum(areas) == intersection_area(deduplicated)


def components(nodes, edges) -> list[set]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        smaller, larger = sorted((component_by_node[a], component_by_node[b]), key=len)
        if smaller is not larger:
            larger |= smaller
            component_by_node.update(dict.fromkeys(smaller, larger))
    return list(
        {id(members): members for members in component_by_node.values()}.values()
    )


def _cross_product(a: tuple, b: tuple, c: tuple):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def _interpolate_y(a: tuple, b: tuple, x) -> Fraction:
    return a[1] + Fraction(b[1] - a[1]) * (x - a[0]) / (b[0] - a[0])


def _intersection_points(first: tuple, second: tuple) -> set:
    (a, b), (c, d) = sorted(first), sorted(second)
    if b < c or d < a:
        return set()
    if (
        _cross_product(a, b, c) * _cross_product(a, b, d) < 0
        and _cross_product(c, d, a) * _cross_product(c, d, b) < 0
    ):
        t = Fraction(_cross_product(c, d, a)) / (
            _cross_product(c, d, a) - _cross_product(c, d, b)
        )
        return {(a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))}
    return {
        p
        for p in (a, b, c, d)
        if _cross_product(a, b, p) == 0 == _cross_product(c, d, p)
        and max(a, c) <= p <= min(b, d)
    }
