"""Split a corpus into shards of nearly equal byte size, co-locating identical texts.

Groups of identical texts are hashed into a bounded number of buckets, which Karmarkar-Karp differencing assigns to
shards. Buckets are tiered: those in each tier hold half as many groups as those in the previous one, down to single
groups. This gives the algorithm progressively smaller weights to offset the imbalance left by the larger ones, so
shard sizes end up within about one small document of each other at any corpus size.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdance.llm.columns import null_to_empty, unique_column_name
from verdance.llm.kernels.differencing import partition_evenly
from verdance.scaling.staging import materialize, materialize_and_measure

ROW_OVERHEAD_BYTES = 16
MAX_SHARDS = 2048
_BUCKETS_PER_SHARD_AND_TIER = 16


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    n_salts: int = 1024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``size`` (UTF-8 text bytes plus 16), ``shard`` and ``slot`` (position in the shard), the last two 0-based.

    Identical texts go to the same shard, so a group larger than the average shard gets its own shard and the
    remaining rows are balanced across the others. Slots are contiguous and ordered by a hash of the id and text.
    Each shard is salted into ``n_salts`` window partitions for numbering, so no task holds a whole shard or group.
    The result is independent of input order and partitioning.

    Null text is treated as empty, and a null id is treated as a regular id. All rows are preserved, and duplicate
    rows get distinct slots. Existing columns with the same names are overwritten. If there are fewer groups than
    shards, the trailing shards are empty. ``docs`` is scanned twice.
    """
    if not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(f"n_shards must lie between 1 and {MAX_SHARDS}")
    text = null_to_empty(text_col)
    n_buckets = _BUCKETS_PER_SHARD_AND_TIER * max(n_shards, 64)
    meta_struct = F.struct(
        F.col(id_col).alias("id"),
        F.xxhash64(text).alias("group"),
        (F.octet_length(text).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.pmod(F.xxhash64(id_col, text), F.lit(n_salts)).alias("lane"),
    )
    meta_col = unique_column_name(docs, "placing")
    meta = F.col(meta_col)
    docs_with_meta = docs.withColumn(meta_col, meta_struct)
    meta_df, stats = materialize_and_measure(
        docs_with_meta.select(meta_col), size=F.sum(meta["size"])
    )

    # The three broadcast tables are bounded by n_buckets, 65 * n_buckets and n_shards * n_salts rows, respectively.
    group_sizes = meta_df.groupBy(meta["group"].alias("key")).agg(
        F.sum(meta["size"]).alias("value")
    )
    heavy_groups = materialize(
        group_sizes.filter(F.col("value") > (stats["size"] or 0) / n_buckets)
    )

    def with_bucket(df: DataFrame) -> DataFrame:
        flagged = _with_lookup_field(
            df, meta_col, "heavy_size", meta["group"], heavy_groups
        )
        return flagged.withColumn(
            meta_col, meta.withField("bundle", _bucket_id(meta, n_buckets))
        )

    bucket_to_shard = _assign_buckets_to_shards(
        with_bucket(meta_df).select(f"{meta_col}.*"), n_shards
    )

    def with_shard(df: DataFrame) -> DataFrame:
        return _with_lookup_field(
            with_bucket(df), meta_col, "shard", meta["bundle"], bucket_to_shard
        )

    salted_key = meta["shard"].cast("long") * n_salts + meta["lane"]
    key_counts = (
        with_shard(meta_df)
        .groupBy(meta["shard"].alias("shard"), salted_key.alias("key"))
        .count()
    )
    rows_before = F.sum("count").over(
        Window.partitionBy("shard").orderBy("key")
    ) - F.col("count")
    slot_offsets = materialize(key_counts.select("key", rows_before.alias("value")))
    assigned = _with_lookup_field(
        with_shard(docs_with_meta), meta_col, "first_slot", salted_key, slot_offsets
    )
    local_index = (
        F.row_number().over(
            Window.partitionBy(salted_key).orderBy(meta["id"], meta["group"])
        )
        - 1
    )
    output_cols = {
        "size": meta["size"],
        "shard": meta["shard"],
        "slot": meta["first_slot"] + local_index,
    }
    return assigned.withColumns(output_cols).drop(meta_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard. Fails if the path exists.

    Each file holds a contiguous range of slots, and sorting a shard's files by name gives slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _bucket_id(meta: Column, n_buckets: int) -> Column:
    """Give each heavy group its own bucket, and bucket the rest by log2 of their hash, ``n_buckets`` per tier."""
    tiered_bucket = F.floor(F.log2(F.abs(meta["group"].cast("double")) + 1) * n_buckets)
    return F.when(meta["heavy_size"].isNull(), tiered_bucket).otherwise(meta["group"])


def _assign_buckets_to_shards(bucketed: DataFrame, n_shards: int) -> DataFrame:
    buckets = (
        bucketed.groupBy("bundle")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by("bundle")
    )
    shard_ids = pa.array(
        partition_evenly(buckets["size"].to_pylist(), n_shards), pa.int32()
    )
    return bucketed.sparkSession.createDataFrame(
        pa.table({"key": buckets["bundle"], "value": shard_ids})
    )


def _with_lookup_field(
    df: DataFrame, struct_col: str, field: str, key: Column, lookup_df: DataFrame
) -> DataFrame:
    """Broadcast-join a small lookup table on ``key`` and add its ``value`` to ``struct_col``, or null if unmatched."""
    entry_col = unique_column_name(df, "entry")
    entries = F.broadcast(lookup_df.select(F.struct("key", "value").alias(entry_col)))
    joined = df.join(entries, key == F.col(entry_col)["key"], "left")
    return joined.withColumn(
        struct_col, F.col(struct_col).withField(field, F.col(entry_col)["value"])
    ).drop(entry_col)
