"""Distributed connected components using randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize, materialize_and_measure

EDGE_DDL = "a bigint, b bigint"


def connected_components(edges: DataFrame, *, task_links: int = 200_000) -> DataFrame:
    """Map each ``node`` in ``edges`` (``a``, ``b``) to a ``root``, the representative node of its component.

    Each iteration draws a new pseudorandom ordering and relabels every node with the minimum of itself and its
    neighbours. This shrinks the graph by a constant factor, so even a long chain needs only O(log n) iterations. Once
    at most ``task_links`` edges remain, they are processed in a single task. High-degree nodes are pre-aggregated and
    their joins are salted to avoid skew.
    """
    edges, label_maps = materialize(edges), []
    while True:
        label_maps.append(
            LookupTable(_pick_min_neighbours(edges, salt=len(label_maps)), ["node"])
        )
        edges, metrics = materialize_and_measure(
            _relabel_edges(edges, label_maps[-1]), n_links=F.count("*")
        )
        if metrics["n_links"] <= task_links:
            break

    roots = edges.coalesce(1).mapInArrow(_finish, "node bigint, root bigint")
    for label_map in reversed(label_maps):
        joined = lookup_join(
            label_map.table, roots.withColumnRenamed("node", "name"), ["name"], "left"
        )
        roots = joined.select("node", F.coalesce("root", "name").alias("root"))
    return roots


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory edge list and, for each one, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    roots = np.arange(len(nodes))
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return nodes, nodes[roots]


def _pick_min_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(endpoint, F.lit(salt)).alias("order"),
                F.col(endpoint).alias("name"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    return candidates.groupBy("node").agg(
        F.min_by("first.name", "first.order").alias("name")
    )


def _relabel_edges(edges: DataFrame, label_map: LookupTable) -> DataFrame:
    for endpoint in "ab":
        edges = (
            label_map.join(edges.withColumnRenamed(endpoint, "node"))
            .drop("node")
            .withColumnRenamed("name", endpoint)
        )
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return without_self_loops.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edge_batches := list(batches):
        edges = pa.Table.from_batches(edge_batches)
        nodes, roots = local_connected_components(
            edges["a"].to_numpy(), edges["b"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "root": roots})
