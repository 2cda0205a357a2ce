"""Size-aware repartitioning for rows that represent very different amounts of work, such as files."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.scaling.staging import get_num_partitions


def repartition_by_size(df: DataFrame, key: Column, size: Column) -> DataFrame:
    """Repartition so that no partition, excluding its last row, exceeds twice the average total size or row count.

    Each row is weighted by its size plus the mean size, and the cumulative weight is split into equal ranges.
    The running sum is computed per hash bucket of ``key``, which avoids a global sort.
    ``df`` is scanned twice and should be materialized. Null sizes are treated as 0.
    """
    num_partitions = get_num_partitions(df.sparkSession)
    size = F.greatest(size.cast("double"), F.lit(0.0))
    bucket = F.pmod(F.xxhash64(key), F.lit(num_partitions)).cast("int")
    counts = np.zeros(num_partitions)
    sizes = np.zeros(num_partitions)
    for bucket_id, count, total in (
        df.groupBy(bucket).agg(F.count("*"), F.sum(size)).collect()
    ):
        counts[bucket_id], sizes[bucket_id] = count, total
    if not counts.any():
        return df.limit(0)
    mean_size = max(float(sizes.sum() / counts.sum()), 1.0)
    weights = sizes + mean_size * counts
    preceding = (
        Window.partitionBy(bucket)
        .orderBy(key)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.lit(weights.cumsum() - weights)[bucket] + F.coalesce(
        F.sum(size + mean_size).over(preceding), F.lit(0)
    )
    partition_id = F.least(
        F.floor(offset / float(weights.sum()) * num_partitions),
        F.lit(num_partitions - 1),
    ).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )
