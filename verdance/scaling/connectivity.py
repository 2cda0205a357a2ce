"""Distributed minimax paths to an outlet node in a spatial graph that may be too large for one task.

Flood filling is a minimax path problem. Connected components reduce to one as well: connect every node to the
outlet with an edge weighted by its own id, and a node's minimax level is the smallest id in its component.

The grid is partitioned into square regions whose width grows eightfold per tier. Each task contracts one region to
the few edges between its boundary nodes, and records a pointer from each interior node to the boundary node it
drains to. The pointers are then resolved from the top tier down. The number of passes is therefore logarithmic in
the grid width regardless of path length, and a task holds only the region boundaries of the tier below.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from verdance.kernels.drainage import (
    MIN_LEVEL,
    build_drainage_forest,
    reduce_to_outlet_edges,
)
from verdance.scaling.staging import materialize, materialize_and_measure

OUTLET = MIN_LEVEL
TIER_BITS = 3

EDGE_DDL = "region_y bigint, region_x bigint, a bigint, a_tier int, b bigint, b_tier int, weight bigint"
"""Each edge belongs to one tier-0 region. A node's tier is the lowest at which one region contains all its edges."""


def lowest_common_tier(
    first_y: Column, first_x: Column, last_y: Column, last_x: Column
) -> Column:
    """Return the lowest tier at which two tier-0 regions fall within the same region."""
    diff_bits = first_y.bitwiseXOR(last_y).bitwiseOR(first_x.bitwiseXOR(last_x))
    return (
        F.when(diff_bits == 0, 0)
        .otherwise(F.ceil(F.length(F.bin(diff_bits)) / TIER_BITS))
        .cast("int")
    )


def compute_minimax_levels(
    edges: DataFrame, graph_keys: Sequence[str] = (), first_tier: int = 0
) -> DataFrame:
    """Return each ``node`` with the ``level`` of its minimax path to :data:`OUTLET`, which all nodes must reach.

    ``edges`` has the ``graph_keys`` columns, which identify independent graphs, followed by those of :data:`EDGE_DDL`.
    """
    pointers_by_tier = []
    tier = first_tier
    has_edges = True
    while has_edges:
        reduced, metrics = materialize_and_measure(
            _reduce_regions(edges, graph_keys, tier),
            n_links=F.count_if(~F.col("is_note")),
        )
        pointers_by_tier.append(
            reduced.filter("is_note").select(*graph_keys, "a", "b", "weight")
        )
        edges = reduced.filter(~F.col("is_note")).drop("is_note")
        has_edges = metrics["n_links"] > 0
        tier += 1

    node = F.col("a").alias("node")
    at_outlet = F.col("b") == OUTLET
    levels = pointers_by_tier.pop().select(
        *graph_keys, node, F.col("weight").alias("level")
    )
    for pointers in reversed(pointers_by_tier):
        direct = pointers.filter(at_outlet).select(*graph_keys, node, "weight")
        indirect = pointers.filter(~at_outlet).join(
            levels.withColumnRenamed("node", "b"), [*graph_keys, "b"]
        )
        levels = materialize(
            levels.union(direct).union(
                indirect.select(*graph_keys, node, F.greatest("weight", "level"))
            )
        )
    return levels


def _reduce_regions(
    edges: DataFrame, graph_keys: Sequence[str], tier: int
) -> DataFrame:
    """Contract each region to pointers (``is_note`` rows: ``a`` drains to ``b``) and edges between its exit nodes."""
    key_columns = [*graph_keys, "region_y", "region_x"]

    def reduce_region(region: pa.Table) -> pa.Table:
        def concat_endpoints(suffix: str) -> np.ndarray:
            return np.concatenate(
                [region[f"a{suffix}"].to_numpy(), region[f"b{suffix}"].to_numpy()]
            )

        nodes, first_index, endpoints = np.unique(
            concat_endpoints(""), return_index=True, return_inverse=True
        )
        tiers = concat_endpoints("_tier")[first_index]
        weight = region["weight"].to_numpy()
        is_exit = (tiers > tier) | (nodes == OUTLET)
        forest = build_drainage_forest(*endpoints.reshape(2, -1), weight, is_exit)
        interior = np.flatnonzero(~is_exit)
        pointers = (interior, forest.exit[interior], forest.level[interior])
        a, b, weight = map(
            np.concatenate,
            zip(
                pointers,
                reduce_to_outlet_edges(*endpoints.reshape(2, -1), weight, forest),
            ),
        )
        columns = dict(
            a=nodes[a], a_tier=tiers[a], b=nodes[b], b_tier=tiers[b], weight=weight
        )
        key_arrays = {name: pa.repeat(region[name][0], len(a)) for name in key_columns}
        return pa.table(
            {**key_arrays, **columns, "is_note": np.arange(len(a)) < len(interior)}
        )

    region_keys = (
        F.shiftright(name, TIER_BITS * tier) for name in ("region_y", "region_x")
    )
    schema = StructType(
        [*edges.schema.toNullable(), StructField("is_note", BooleanType())]
    )
    return edges.groupBy(*graph_keys, *region_keys).applyInArrow(reduce_region, schema)
