"""Mix sources to target weights using balanced sampling.

With a sampling rate of 2.4, every document in a source is included twice, and a third time with probability 0.4. The
fractional part is sampled with the cube method, so each source's word and document counts match their expected
totals to within roughly one small document. Independent sampling would deviate far more.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import word_count
from verdance.llm.decisions import apply_copy_counts
from verdance.llm.kernels.cube import run_landing_phase, run_flight_phase
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import (
    materialize,
    materialize_and_measure,
    repartition_by_keys,
)

_MAX_CARRYOVER_UNITS = 64


def cyclic_weights(
    docs: DataFrame, pattern: Sequence[float], *, source_col: str = "source"
) -> DataFrame:
    """Assign a ``weight`` to each ``source`` by cycling through ``pattern`` in source code point order, nulls last."""
    sources_df = (
        docs.select(F.col(source_col).alias("source"))
        .distinct()
        .orderBy(F.asc_nulls_last("source"))
    )
    position_cols = {
        "task": F.spark_partition_id(),
        "row": F.monotonically_increasing_id(),
    }
    numbered_df = materialize(sources_df.withColumns(position_cols))
    offsets, n_preceding = {}, 0
    for partition_id, first_row, n_rows in sorted(
        numbered_df.groupBy("task").agg(F.min("row"), F.count("*")).collect()
    ):
        offsets[partition_id] = (n_preceding - first_row) % len(pattern)
        n_preceding += n_rows
    offset = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )[F.col("task")]
    weight = F.lit([float(weight) for weight in pattern])[
        ((F.col("row") + offset) % len(pattern)).cast("int")
    ]
    return numbered_df.select("source", weight.alias("weight"))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    size: Column | None = None,
    block_rows: int = 4096,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Compute each document's copy count in the mix. Returns ``id, source, size, source_size, target, copies``.

    A budget of ``budget_share`` times the total corpus size is allocated to sources in proportion to ``weights``
    (``source``, ``weight``). Each target is capped at ``max_repeats`` times the source's size, and the excess is
    redistributed to the other sources by weight. ``size`` defaults to the word count of ``text``. Each task samples
    about ``block_rows`` documents of a source at a time, regardless of the source's size. The result depends on the
    input rows, ``block_rows`` and ``seed``, but not on row order or partitioning.

    Null is a valid source and a valid id. Null and empty texts have size 0. Rows with the same id and source are
    treated as one document and their sizes are summed. A source with zero size or no positive weight contributes
    nothing. If a source has several weights, the largest is used. Other columns are not read, and empty input
    produces an empty result.
    """
    if block_rows < 2 * _MAX_CARRYOVER_UNITS:
        raise ValueError(f"block_rows must be at least {2 * _MAX_CARRYOVER_UNITS}")
    size = (
        word_count("text") if size is None else F.coalesce(size.cast("long"), F.lit(0))
    )
    doc_sizes_df = docs.select(
        F.col(id_col).alias("id"), _stratum(source_col), size.alias("size")
    )
    units_df = materialize(
        doc_sizes_df.groupBy("id", "stratum").agg(
            F.sum("size").alias("size"), F.count("*").alias("n_rows")
        )
    )

    source_sizes_df = units_df.groupBy("stratum").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.count("*") / block_rows).alias("n_blocks"),
    )
    source_lookup = LookupTable(
        _with_target_sizes(source_sizes_df, weights, budget_share, max_repeats),
        ["stratum"],
        blocks=F.max("n_blocks"),
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    inclusion_probs_df = source_lookup.join(units_df).withColumns(
        {
            "certain": F.floor(rate),
            "chance": rate - F.floor(rate),
            "draw": F.xxhash64("id", F.lit(seed)),
        }
    )
    sampled_df = _balanced_sample(
        inclusion_probs_df,
        source_lookup.facts["blocks"] or 1,
        block_rows // _MAX_CARRYOVER_UNITS,
    )
    copies = (F.col("certain") + F.col("chance")).cast("int")
    return sampled_df.select(
        "id", "stratum.source", "size", "source_size", "target", copies.alias("copies")
    )


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """Build the mixed corpus by repeating each row of ``docs``, unchanged, by its copy count from :func:`plan_mix`.

    The join on id and source is null-safe, and rows missing from the plan are kept once. Duplicate rows share the
    same copy count. No input column is overwritten, regardless of its name.
    """
    join_key = F.struct(F.col(id_col).alias("id"), F.col(source_col).alias("source"))
    return apply_copy_counts(
        docs, join_key, plan.select(F.struct("id", "source").alias("key"), "copies")
    )


def _stratum(source_col: str) -> Column:
    """Wrap the source column in a struct to use as a null-safe join key."""
    return F.struct(F.col(source_col).alias("source")).alias("stratum")


def _with_target_sizes(
    source_sizes_df: DataFrame,
    weights: DataFrame,
    budget_share: float,
    max_repeats: int,
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise the size per unit weight until no more sources are capped."""
    valid_weights_df = (
        weights.filter(F.col("weight") > 0)
        .groupBy(_stratum("source"))
        .agg(F.max("weight").alias("weight"))
    )
    weighted_df = source_sizes_df.join(valid_weights_df, "stratum", "left").withColumn(
        "weight", F.coalesce("weight", F.lit(0.0))
    )
    sources_df, stats = materialize_and_measure(
        weighted_df, size=F.sum("source_size"), weight=F.sum("weight")
    )
    budget = budget_share * (stats["size"] or 0)
    size_cap = F.col("source_size") * max_repeats

    size_per_weight = 0.0
    n_capped = 0
    capped_size = 0
    uncapped_weight = stats["weight"]
    while uncapped_weight:
        size_per_weight = (budget - capped_size) / uncapped_weight
        is_capped = F.col("weight") * size_per_weight > size_cap
        prev_n_capped = n_capped
        n_capped, capped_size, uncapped_weight = sources_df.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped:
            break
    return sources_df.withColumn(
        "target", F.least(F.col("weight") * size_per_weight, size_cap)
    ).drop("weight")


def _balanced_sample(units_df: DataFrame, max_blocks: int, fan_in: int) -> DataFrame:
    """Round every inclusion probability (``chance``) to 0 or 1 using the cube method.

    The flight phase resolves all but a few documents in each block. The unresolved documents from ``fan_in`` blocks
    are merged into one block for the next pass. The landing phase runs once a source is down to a single block.
    """
    resolved_dfs = []
    is_resolved = F.col("chance").isin(0, 1)
    while True:
        blocks_df = repartition_by_keys(
            units_df.withColumn("block", F.pmod("draw", "n_blocks")), "stratum", "block"
        )
        sampled_df = blocks_df.groupBy("stratum", "block").applyInArrow(
            _run_block_flight_phase, blocks_df.schema.toNullable()
        )
        if max_blocks == 1:
            return reduce(DataFrame.union, resolved_dfs, sampled_df)
        sampled_df = materialize(sampled_df)
        resolved_dfs.append(sampled_df.filter(is_resolved))
        units_df = sampled_df.filter(~is_resolved).withColumn(
            "n_blocks", F.ceil(F.col("n_blocks") / fan_in)
        )
        max_blocks = -(-max_blocks // fan_in)


def _run_block_flight_phase(block: pa.Table) -> pa.Table:
    block = block.sort_by("draw")
    n_blocks = block["n_blocks"][0].as_py()
    rng = np.random.default_rng([abs(block["draw"][0].as_py()), n_blocks])
    balancing_vars = np.column_stack(
        [block["size"].to_numpy(), block["n_rows"].to_numpy()]
    ).astype(float)
    inclusion_probs = run_flight_phase(
        block["chance"].to_numpy(), balancing_vars, _MAX_CARRYOVER_UNITS, rng
    )
    if n_blocks == 1:
        inclusion_probs = run_landing_phase(inclusion_probs, balancing_vars, rng)
    return block.set_column(
        block.schema.get_field_index("chance"), "chance", pa.array(inclusion_probs)
    )
