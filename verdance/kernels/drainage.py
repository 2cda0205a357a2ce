"""Minimax paths through a bounded-size partition of a weighted graph, in NumPy.

The *level* of a path is its maximum edge weight. A node *drains* to the outlet that it can reach at the lowest
level.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

MIN_LEVEL = -(2**63)


class DrainageForest(NamedTuple):
    """Each node's outlet (``exit``) and path ``level``, and the indices of the forest's edges (``links``)."""

    exit: np.ndarray
    level: np.ndarray
    links: np.ndarray


def build_drainage_forest(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray, is_outlet: np.ndarray
) -> DrainageForest:
    """Build a minimum spanning forest rooted at the outlets from undirected edges, using Boruvka's algorithm.

    Each pass merges every component without an outlet along its lightest edge, at least halving their number.
    """
    nodes = np.arange(len(is_outlet))
    component = nodes
    level = np.full(len(nodes), MIN_LEVEL)
    forest_edges = [nodes[:0]]
    edges = np.argsort(weight)
    src, dst = src[edges], dst[edges]
    while True:
        is_candidate = (src != dst) & ~(is_outlet[src] & is_outlet[dst])
        src = src[is_candidate]
        dst = dst[is_candidate]
        edges = edges[is_candidate]
        if not len(edges):
            return DrainageForest(component, level, np.concatenate(forest_edges))
        min_rank = np.full(len(nodes), len(edges))
        rank = np.arange(len(edges))
        np.minimum.at(min_rank, src, rank)
        np.minimum.at(min_rank, dst, rank)
        active = np.flatnonzero((min_rank < len(edges)) & ~is_outlet)
        selected = min_rank[active]

        merge_level = np.full(len(nodes), MIN_LEVEL)
        merge_level[active] = weight[edges[selected]]
        level = np.maximum(level, merge_level[component])

        parent = nodes.copy()
        parent[active] = targets = src[selected] + dst[selected] - active
        is_root = (parent[targets] == active) & (active < targets)
        parent[active[is_root]] = active[is_root]
        forest_edges.append(edges[selected[~is_root]])
        while not np.array_equal(grandparent := parent[parent[active]], parent[active]):
            parent[active] = grandparent
        component = parent[component]
        src = parent[src]
        dst = parent[dst]


def reduce_to_outlet_edges(
    src: np.ndarray, dst: np.ndarray, weight: np.ndarray, drainage: DrainageForest
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Contract the graph to a spanning forest over its outlets, preserving the minimax levels between them."""
    src, dst = drainage.exit[src], drainage.exit[dst]
    cross_edges = np.flatnonzero(src != dst)
    outlets, endpoints = np.unique(
        np.concatenate([src[cross_edges], dst[cross_edges]]), return_inverse=True
    )
    forest = build_drainage_forest(
        *endpoints.reshape(2, -1), weight[cross_edges], np.zeros(len(outlets), bool)
    )
    forest_edges = cross_edges[forest.links]
    return src[forest_edges], dst[forest_edges], weight[forest_edges]
