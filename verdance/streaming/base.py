"""Shared streaming utilities: file sources, table replay and the base class for streaming jobs."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import AtomicType

from verdance.sources.tables import SCHEMAS, file_stream_options


def read_input_stream(
    spark: SparkSession, table_name: str, folder: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from a folder, using the fixed schema of the given input table."""
    return (
        spark.readStream.schema(SCHEMAS[table_name])
        .options(**file_stream_options(files_per_batch))
        .parquet(folder)
    )


def partition_by_arrival(
    df: DataFrame, arrival_col: str, n_batches: int = 3
) -> tuple[DataFrame, int]:
    """Range-partition ``df`` by arrival time and return it with the number of files per micro-batch.

    Write the result to a folder and stream from it to replay historical data, for a backfill or to test a job.
    """
    files_per_batch = math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / n_batches
    )
    tiebreakers = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, AtomicType) and field.name != arrival_col
    ]
    return (
        df.repartitionByRange(n_batches * files_per_batch, arrival_col, *tiebreakers),
        files_per_batch,
    )


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables under ``folder``.

    The checkpoint is stored in the same folder and batch writes are idempotent, so a restarted job neither loses
    nor duplicates output. Data can arrive arbitrarily late, so no job sets a watermark.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the output tables. Even a replayed batch must be consumed so that state is committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last processed micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``10 minutes``; if omitted, process available data and stop."""
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.absorb)
        )
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", f"{self.folder}/progress").start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the result."""
        self.start(stream_df).awaitTermination()
        return self.read()
