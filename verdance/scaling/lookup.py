"""Skew-resistant joins and aggregations for data with hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from copy import copy

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from verdance.scaling.staging import materialize_and_measure, get_num_partitions

BROADCAST_SETTING = "spark.verdance.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
GROUP_ROWS_SETTING = "spark.verdance.groupRows"
DEFAULT_GROUP_ROWS = 4096
_SLOT_BYTES = 8
_STREAMING_SKEW_FACTOR = 16
_BUCKETS_PER_TASK = 16
_BUCKET = "_lookup_bucket"
_SHARES = "_lookup_shares"
_SALT = "_lookup_salt"

Aggregator = Callable[[DataFrame], DataFrame]
SaltedAggregator = Callable[[DataFrame, list[str]], DataFrame]


class LookupTable:
    """The lookup side of a join, such as per-product calibration values.

    The table is materialized and measured once, and broadcast if it fits within ``spark.verdance.broadcastBytes``.
    Otherwise both sides are shuffled, and each hot key is salted in proportion to its share of the rows. Streaming
    input cannot be counted in advance, so all its keys use the same salt factor.
    ``metrics`` are extra aggregates computed during materialization; their values are available in :attr:`facts`.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], **metrics: Column):
        self.keys = list(keys)
        row_bytes = sum(
            (_estimate_bytes(F.col(f.name), f.dataType) for f in table.schema), F.lit(0)
        )
        self.table, self.facts = materialize_and_measure(
            table,
            n_rows=F.count("*"),
            n_bytes=F.coalesce(F.sum(row_bytes), F.lit(0)),
            **metrics,
        )
        self.is_small = self.facts["n_bytes"] <= get_broadcast_threshold(
            table.sparkSession
        )
        self.is_empty = self.facts["n_rows"] == 0

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) with this table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def part(self, condition: Column, *columns: str) -> LookupTable:
        """Return a filtered, projected view. It cannot be larger, so it is not materialized or measured again."""
        subset = copy(self)
        subset.table = self.table.filter(condition).select(*self.keys, *columns)
        return subset

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        """Join with keys counted and salted per hash bucket, so the counts stay small at any key cardinality.

        All keys in a hot bucket are salted, which replicates at most about an eighth of this table.
        """
        # Cast join keys to their common type, since equal values of different types can hash differently.
        key_schema = df.select(*self.keys).union(self.table.select(*self.keys)).schema
        key_hash = F.xxhash64(
            *(F.col(key.name).cast(key.dataType) for key in key_schema)
        )
        bucket = F.pmod(
            key_hash, F.lit(_BUCKETS_PER_TASK * get_num_partitions(df.sparkSession))
        )
        if df.isStreaming:
            skewed_buckets, salt_factor = None, F.lit(_STREAMING_SKEW_FACTOR)
        elif (skewed_buckets := _find_skewed_buckets(df, bucket)) is not None:
            salt_factor = F.coalesce(_SHARES, F.lit(1))
        else:
            return df.join(self.table.hint("merge"), self.keys, how)

        def add_salt(side: DataFrame, salt: Column) -> DataFrame:
            if skewed_buckets is not None:
                side = side.join(
                    F.broadcast(skewed_buckets), bucket == F.col(_BUCKET), "left"
                )
            return side.withColumn(_SALT, salt).drop(_BUCKET, _SHARES)

        # Derive the salt from the row's values so that partitioning is deterministic across task retries.
        scalar_columns = [
            f"`{f.name}`" for f in df.schema if isinstance(f.dataType, AtomicType)
        ]
        salted_df = add_salt(
            df, F.pmod(F.xxhash64(*self.keys, *scalar_columns), salt_factor)
        )
        replicated_df = add_salt(
            self.table, F.explode(F.sequence(F.lit(0), salt_factor - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, _SALT], how
        ).drop(_SALT)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, of data that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` with a single-use :class:`LookupTable`."""
    return LookupTable(table, keys).join(df, how)


def aggregate_by_group_size(
    df: DataFrame, keys: Sequence[str], agg_small: Aggregator, agg_large: Aggregator
) -> DataFrame:
    """Aggregate small groups with a fast single-task strategy and large groups with a distributed one.

    ``agg_small`` receives groups of at most ``spark.verdance.groupRows`` rows and may collect each in one task.
    ``agg_large`` receives all larger groups and must not. ``df`` is scanned more than once.
    """
    large = LookupTable(
        df.groupBy(*keys)
        .count()
        .filter(F.col("count") > _get_max_group_rows(df))
        .drop("count"),
        keys,
    )
    if large.is_empty:
        return agg_small(df)
    return agg_small(large.join(df, "left_anti")).unionByName(
        agg_large(large.join(df, "left_semi"))
    )


def aggregate_with_salting(
    df: DataFrame,
    keys: Sequence[str],
    having: Column,
    salt_column: str,
    agg_fn: SaltedAggregator,
) -> DataFrame:
    """Aggregate the groups that satisfy ``having``, salting hot groups to spread them across tasks.

    Each row gets a ``part`` salt column. A group has one part unless it exceeds ``spark.verdance.groupRows``.
    ``agg_fn`` also receives the columns to shuffle by. For unsplit groups these are just the keys, so aggregating
    within them needs no second shuffle. ``df`` is scanned more than once.
    """
    n_parts = F.col("n_parts")
    part_counts = df.groupBy(*keys).agg(
        F.when(having, F.ceil(F.count("*") / _get_max_group_rows(df))).alias("n_parts")
    )
    groups = LookupTable(
        part_counts.filter(n_parts.isNotNull()), keys, n_split=F.count_if(n_parts > 1)
    )

    def salt_groups(condition: Column) -> DataFrame:
        matched_df = groups.part(condition, "n_parts").join(df)
        return matched_df.withColumn(
            "part", F.pmod(F.xxhash64(salt_column), n_parts)
        ).drop("n_parts")

    unsplit = agg_fn(salt_groups(n_parts == 1), list(keys))
    return (
        unsplit.union(agg_fn(salt_groups(n_parts > 1), [*keys, "part"]))
        if groups.facts["n_split"]
        else unsplit
    )


def _get_max_group_rows(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(GROUP_ROWS_SETTING, str(DEFAULT_GROUP_ROWS)))


def _find_skewed_buckets(df: DataFrame, bucket: Column) -> DataFrame | None:
    """Return buckets larger than an average partition, with their salt factors; there are fewer than partitions."""
    counts = dict(df.groupBy(bucket).count().collect())
    num_tasks = get_num_partitions(df.sparkSession)
    total = sum(counts.values())
    skewed = [
        {_BUCKET: key, _SHARES: -(-n * num_tasks // total)}
        for key, n in counts.items()
        if n * num_tasks > total
    ]
    return (
        df.sparkSession.createDataFrame(pa.Table.from_pylist(skewed))
        if skewed
        else None
    )


def _estimate_bytes(value: Column, dtype: DataType) -> Column | int:
    """Estimate a value's in-memory size. Returns a plain int for fixed-width types."""
    if isinstance(dtype, (StringType, BinaryType)):
        return (
            F.coalesce(F.octet_length(value).cast("long"), F.lit(0)) + 2 * _SLOT_BYTES
        )
    if isinstance(dtype, StructType):
        return sum(
            (_estimate_bytes(value[f.name], f.dataType) for f in dtype), 2 * _SLOT_BYTES
        )
    if isinstance(dtype, MapType):
        keys = F.map_keys(value)
        values = F.map_values(value)
        return _estimate_bytes(keys, ArrayType(dtype.keyType)) + _estimate_bytes(
            values, ArrayType(dtype.valueType)
        )
    if isinstance(dtype, ArrayType):
        element_bytes = _estimate_bytes(value[0], dtype.elementType)
        if isinstance(element_bytes, int):
            total = F.array_size(value).cast("long") * element_bytes
        else:
            total = F.aggregate(
                value,
                F.lit(0).cast("long"),
                lambda acc, x: acc + _estimate_bytes(x, dtype.elementType),
            )
        return F.coalesce(total, F.lit(0)) + 2 * _SLOT_BYTES
    return _SLOT_BYTES
