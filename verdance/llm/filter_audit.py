"""Audit filter overlap: count each filter's removals and redundant failures under every filter ordering.

The corpus is scanned once, regardless of the number of orderings. Rows are counted by the bitmask of filters they fail.
Spark pre-aggregates these counts before the shuffle, so even a heavily skewed ``part`` reduces to at most one row per
bitmask. A Gray code traversal converts the counts into survivor counts for every subset of the filters, and each step
of an ordering is the difference between two subsets' counts.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate, permutations
from math import factorial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdance.llm.columns import nested_literal, null_to_empty
from verdance.llm.kernels.gray_walk import survivors_by_subset
from verdance.scaling.staging import with_columns_no_pushdown

_STEP_SCHEMA = "struct<filter_order string, step int, filter string, number int, bit int, before int>"


def count_survivors_by_subset(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the rows that pass each subset of the filters, returning one ``states`` array per ``part``.

    ``part`` is ``group_key`` cast to a string. ``fail_conditions`` maps each filter name to the condition under which
    a row fails it. ``states`` is indexed by subset bitmask, where bit ``n`` is set if the subset includes the ``n``-th
    filter. Each element holds the total survivor count, followed by the count for each of ``count_conditions``.
    """
    if not fail_conditions:
        raise ValueError("at least one filter is needed")
    n_filters = len(fail_conditions)

    def compute_states(group: pa.Table) -> pa.Table:
        counts = pc.list_flatten(group["counts"]).to_numpy().reshape(group.num_rows, -1)
        states = survivors_by_subset(group["mask"].to_numpy(), counts, n_filters)
        return pa.table({"part": group["part"][:1], "states": [states.tolist()]})

    fail_mask = sum(
        F.when(condition, 1 << i).otherwise(0)
        for i, condition in enumerate(fail_conditions.values())
    )
    flags = F.array(F.lit(True), *(count_conditions or {}).values())
    flagged = df.select(
        null_to_empty(group_key.cast("string")).alias("part"),
        fail_mask.alias("mask"),
        flags.alias("marks"),
    )
    counts = F.array(
        *(F.count_if(F.col("marks")[i]) for i in range(1 + len(count_conditions or {})))
    )
    mask_counts = flagged.groupBy("part", "mask").agg(counts.alias("counts"))
    return mask_counts.groupBy("part").applyInArrow(
        compute_states, "part string, states array<array<bigint>>"
    )


def audit_filters(
    df: DataFrame,
    fail_conditions: Mapping[str, Column],
    group_key: Column,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per ``part``, ``filter_order`` and 1-based ``step``, with these counts (including zeros):

    - ``kept``: rows remaining after the step.
    - ``removed``: rows removed by the step.
    - ``redundant``: rows that fail the step's ``filter`` but were removed by an earlier step.
    - ``unique_fails``: rows that fail only this filter.
    - ``<name>_lost``: for each of ``count_conditions``, the removed rows that satisfy it.
    - ``shapley``: the filter's removals summed over all orderings. Divide by the number of orderings to get its
      Shapley value.

    ``filter_order`` joins the filter names with ``>``, or with no separator if all are single characters. The number
    of orderings is factorial in the number of filters; the output of :func:`count_survivors_by_subset` is far smaller.

    ``part`` is ``group_key`` cast to a string, with null as the empty string. Null conditions are treated as false.
    Duplicate rows are each counted, empty input returns no rows, and only columns used by the arguments are read.
    """
    n_filters = len(fail_conditions)
    states = F.col("states")
    bit = F.col("bit")
    applied_mask = F.col("before")
    full_mask = (1 << n_filters) - 1

    def count_removed(
        from_mask: Column | int, to_mask: Column | int, count_index: int = 0
    ) -> Column:
        return states[from_mask][count_index] - states[to_mask][count_index]

    def shapley_sum(weights: Column) -> Column:
        terms = F.zip_with(weights, states, lambda weight, state: weight * state[0])
        return F.aggregate(terms, F.lit(0).cast("long"), lambda acc, term: acc + term)

    survivors = count_survivors_by_subset(
        df, fail_conditions, group_key, count_conditions
    )
    shapley_sums = F.transform(
        nested_literal(_shapley_weights(n_filters), "array<array<bigint>>"), shapley_sum
    )
    steps = F.inline(
        nested_literal(
            _filter_order_steps(list(fail_conditions)), f"array<{_STEP_SCHEMA}>"
        )
    )
    removed = count_removed(applied_mask, applied_mask + bit)
    lost_cols = (
        count_removed(applied_mask, applied_mask + bit, i).alias(f"{name}_lost")
        for i, name in enumerate(count_conditions or {}, start=1)
    )
    return (
        with_columns_no_pushdown(survivors, shapley=shapley_sums)
        .select("*", steps)
        .select(
            "part",
            "filter_order",
            "step",
            states[applied_mask + bit][0].alias("kept"),
            removed.alias("removed"),
            (count_removed(0, bit) - removed).alias("redundant"),
            count_removed(full_mask - bit, full_mask).alias("unique_fails"),
            *lost_cols,
            F.col("shapley")[F.col("number")].alias("shapley"),
            "filter",
        )
    )


def _filter_order_steps(names: list[str]) -> list[dict]:
    """List every step of every filter ordering, with its filter and the bitmask of previously applied filters."""
    separator = "" if all(len(name) == 1 for name in names) else ">"
    steps = []
    for order in permutations(range(len(names))):
        label = separator.join(names[i] for i in order)
        applied_masks = accumulate((1 << i for i in order), initial=0)
        steps += [
            dict(
                filter_order=label,
                step=step,
                filter=names[i],
                number=i,
                bit=1 << i,
                before=applied_mask,
            )
            for step, (i, applied_mask) in enumerate(zip(order, applied_masks), start=1)
        ]
    return steps


def _shapley_weights(n_filters: int) -> list[list[int]]:
    """Return unnormalized Shapley weights, indexed by filter and subset bitmask.

    If the subset excludes the filter, the weight is the number of orderings in which the filter's step starts from
    that subset. Otherwise it is the negated number of orderings in which the step ends at that subset.
    """

    def weight(bit: int, subset: int) -> int:
        n_preceding = (subset & ~bit).bit_count()
        return (
            (-1 if subset & bit else 1)
            * factorial(n_preceding)
            * factorial(n_filters - 1 - n_preceding)
        )

    return [
        [weight(1 << i, subset) for subset in range(1 << n_filters)]
        for i in range(n_filters)
    ]
