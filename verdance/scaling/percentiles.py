"""Exact percentiles for groups of any size. Spark's built-in ``percentile`` buffers a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.scaling.lookup import LookupTable

HISTOGRAM_BUCKETS = 1024
MAX_SORT_VALUES = 1_000_000


def exact_percentile(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    fraction: float,
    initial_range: tuple[float, float] = (0.0, 1.0),
    sortable: int = MAX_SORT_VALUES,
) -> DataFrame:
    """Compute the linearly interpolated ``percentile`` of a column's finite values for each group that has any.

    A per-group histogram locates the bucket containing the target rank. That bucket is subdivided until it has at
    most ``sortable`` values, and only those are collected and sorted. ``initial_range`` only sets the bounds of the
    first histogram. ``df`` is scanned once per pass, which almost always means twice.
    """
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    values = df.select(*keys, F.col(column).cast("double").alias("_value")).filter(
        value.isNotNull()
    )
    candidates = values.withColumns(
        {
            "low": F.lit(initial_range[0]),
            "high": F.lit(initial_range[1]),
            "rank": F.lit(None).cast("double"),
        }
    )
    results = []
    while True:
        is_pending = F.col("percentile").isNull()
        buckets = LookupTable(
            _locate_percentile_bucket(candidates, keys, fraction),
            keys,
            widest=F.max(F.when(is_pending, F.col("n"))),
        )
        results.append(buckets.table.filter(~is_pending).select(*keys, "percentile"))
        candidates = buckets.join(values).filter(is_pending & value.between(low, high))
        if (buckets.facts["widest"] or 0) <= sortable:
            break
    sorted_df = candidates.groupBy(*keys, "rank").agg(
        F.sort_array(F.collect_list(value)).alias("values")
    )
    results.append(
        sorted_df.select(*keys, value_at_rank(F.col("values"), F.col("rank")))
    )
    return reduce(DataFrame.union, results)


def value_at_rank(sorted_values: Column, rank: Column) -> Column:
    """Return the element of a sorted array at a zero-based rank, interpolating for fractional ranks."""
    lower, upper = (
        F.get(sorted_values, round_fn(rank).cast("int")).cast("double")
        for round_fn in (F.floor, F.ceil)
    )
    return _interpolate(lower, upper, rank)


def median_of_sorted(sorted_values: Column) -> Column:
    """Return the median of a sorted array (the mean of the middle two for even lengths), or null if it is empty."""
    return value_at_rank(sorted_values, (F.array_size(sorted_values) - 1) / 2)


def _interpolate(lower: Column, upper: Column, rank: Column) -> Column:
    return lower + (upper - lower) * (rank - F.floor(rank))


def _locate_percentile_bucket(
    candidates: DataFrame, keys: Sequence[str], fraction: float
) -> DataFrame:
    """Return each group's ``percentile`` if the histogram determines it, else its bucket and the ``rank`` within it."""
    value = F.col("_value")
    n = F.col("n")
    n_before = F.col("before")
    rank = F.col("rank")
    normalized = (value - F.col("low")) / (F.col("high") - F.col("low"))
    bucket = F.floor(
        F.least(F.greatest(normalized, F.lit(0.0)), F.lit(1.0)) * HISTOGRAM_BUCKETS
    )
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        candidates.groupBy(*keys, "rank", bucket.alias("bucket"))
        .agg(
            F.count("*").alias("n"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
        )
        .withColumns(
            {
                "before": F.sum(n).over(group_window.orderBy("bucket")) - n,
                "rank": F.coalesce(rank, (F.sum(n).over(group_window) - 1) * fraction),
            }
        )
        .filter((F.floor(rank) < n_before + n) & (F.ceil(rank) >= n_before))
    )
    lower, upper = F.min("high"), F.max("low")
    return target_buckets.groupBy(*keys).agg(
        F.when(lower <= upper, _interpolate(lower, upper, F.max(rank))).alias(
            "percentile"
        ),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.max(rank - n_before).alias("rank"),
        F.sum(n).alias("n"),
    )
