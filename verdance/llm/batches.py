"""Helpers for applying NumPy functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from verdance.llm.columns import encode_utf8

CHUNK_BYTES = 1 << 18
_NUM_REDUCE_TASKS = 8

TextBatchFn = Callable[[list[bytes]], Mapping[str, Sequence]]


def chunk_texts(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts, in order, in chunks that exceed ``chunk_bytes`` by at most one text."""
    sizes = pc.binary_length(texts).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts[start:stop].to_pylist()


def map_text_to_struct(
    text: Column | str,
    schema: str,
    batch_fn: TextBatchFn,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Compute a struct column from a text column using an Arrow UDF.

    ``batch_fn`` receives a list of UTF-8 encoded texts, with nulls as empty, and returns one sequence per field.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def process_chunk(chunk: list[bytes]) -> pa.StructArray:
        result = batch_fn(chunk)
        return pa.StructArray.from_arrays(
            [pa.array(result[f.name], f.type) for f in arrow_fields],
            fields=arrow_fields,
        )

    @F.arrow_udf(struct_type)
    def text_to_struct_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [process_chunk(chunk) for chunk in chunk_texts(texts, chunk_bytes)]
        )

    return text_to_struct_udf(encode_utf8(text))


def aggregate_counts(
    df: DataFrame, size: int, count_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Return the element-wise sum of the length-``size`` integer vectors that ``count_fn`` computes for each batch.

    Uses tree aggregation: each partition sums its batches and a few reduce tasks combine the partial sums, so the
    amount of data collected to the driver does not grow with the input.
    """

    def make_partition_summer(
        batch_fn: Callable[[pa.RecordBatch], np.ndarray],
    ) -> Callable:
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {"counts": [sum(map(batch_fn, batches), np.zeros(size, np.int64))]}
            )

        return sum_partition

    def merge_counts(partials: pa.RecordBatch | pa.Table) -> np.ndarray:
        return (
            pc.list_flatten(partials["counts"]).to_numpy().reshape(-1, size).sum(axis=0)
        )

    schema = "counts array<bigint>"
    partial_counts = df.mapInArrow(make_partition_summer(count_fn), schema)
    return merge_counts(
        partial_counts.repartition(_NUM_REDUCE_TASKS)
        .mapInArrow(make_partition_summer(merge_counts), schema)
        .toArrow()
    )
