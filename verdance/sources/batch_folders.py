"""Append-only Parquet tables with one directory per batch, for streams and other jobs that upsert incrementally."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import get_num_partitions
from verdance.sources import storage
from verdance.sources.tables import empty_table

_BATCH = re.compile(r".*/batch=([^/]+)")


class BatchPartitionedTable:
    """An append-only, merge-on-read table laid out as ``<path>/batch=<number>-<attempt>/<partition>=<value>``.

    Rows in later batches supersede those with the same ``keys``, which must be non-null. A batch is committed once
    Spark writes its ``_SUCCESS`` marker, so readers never see partial batches and interrupted writes are harmless.

    ``partition`` is the name and expression of a coarse integer column derived from the keys, with at most a few
    thousand values, such as a month or a spatial zone. A batch reads only the partitions that it touches.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        partition: tuple[str, Column],
    ):
        self._spark = spark
        self._path = path.rstrip("/")
        self._schema = schema
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._partition_name = partition[0]
        self._partition = partition[1].cast("int")

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Write rows with unique keys as the next batch, or as ``batch_id`` unless that batch is already committed."""
        committed_ids = {
            int(name.partition("-")[0]) for name in self._complete_batches()
        }
        if batch_id in committed_ids:
            return
        name = f"{max(committed_ids, default=-1) + 1 if batch_id is None else batch_id:010d}-{uuid.uuid4().hex[:8]}"
        output_df = df.select(
            *self._columns, self._partition.alias(self._partition_name)
        )
        sort_keys = (self._partition_name, *self._keys)
        # Range partitioning balances tasks for both a single hot partition and many small ones.
        sorted_df = output_df.repartitionByRange(
            get_num_partitions(self._spark), *sort_keys
        ).sortWithinPartitions(*sort_keys)
        writer = sorted_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.partitionBy(self._partition_name).parquet(f"{self._path}/batch={name}")

    def read(self) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if no batch is committed."""
        return self._latest(
            self._scan(
                [f"{self._path}/batch={name}" for name in self._complete_batches()]
            )
        )

    def rows_for(
        self, keys_df: DataFrame, partitions: Collection[int] | None = None
    ) -> DataFrame:
        """Return the latest rows matching ``keys_df``, whose columns are the table's keys or a prefix of them.

        ``partitions`` is required if those columns do not determine the partition. Within each partition, a range
        filter on the first key is pushed down to the files, which are sorted by that key.
        """
        batches = self._complete_batches()
        first_key = F.col(self._keys[0])
        if not batches:
            return empty_table(self._spark, self._schema)
        metrics = (
            {"partitions": F.collect_set(self._partition)} if partitions is None else {}
        )
        keys = LookupTable(
            keys_df.distinct(),
            keys_df.columns,
            least=F.min(first_key),
            greatest=F.max(first_key),
            **metrics,
        )
        partition_values = ",".join(map(str, keys.facts.get("partitions", partitions)))
        folders = storage.glob_paths(
            self._spark,
            f"{self._path}/batch=*/{self._partition_name}={{{partition_values}}}",
        )
        committed_df = self._scan(
            [folder for folder in folders if _BATCH.match(folder)[1] in batches]
        )
        in_range_df = committed_df.filter(
            first_key.between(keys.facts["least"], keys.facts["greatest"])
        )
        return self._latest(keys.join(in_range_df, "left_semi"))

    def _complete_batches(self) -> set[str]:
        markers = storage.glob_paths(self._spark, f"{self._path}/batch=*/_SUCCESS")
        return {_BATCH.match(marker)[1] for marker in markers}

    def _scan(self, folders: list[str]) -> DataFrame:
        schema = f"{self._schema}, batch string, {self._partition_name} int"
        if not folders:
            return empty_table(self._spark, schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._path)
            .parquet(*sorted(folders))
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.row_number().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        )
        return (
            df.withColumn("_age", recency_rank)
            .filter(F.col("_age") == 1)
            .select(*self._columns)
        )
