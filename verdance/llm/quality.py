"""Document quality scoring with a byte-level convolutional network trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verdance.llm.batches import map_text_to_struct
from verdance.llm.columns import unique_column_name, encode_utf8, with_struct_fields
from verdance.llm.kernels.byte_network import (
    BATCH_TEXTS,
    ByteNetwork,
    chunk_text,
    train_with_adam,
    mean_gradients,
    probabilities,
    text_gradients,
    train,
)
from verdance.scaling.lookup import LookupTable
from verdance.scaling.staging import cached

MIN_SCORE = 0.7


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4096,
    steps: int = 500,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> ByteNetwork:
    """Train a binary classifier that predicts the 0/1 label from the text alone.

    Training uses the full text of at most ``max_examples`` labelled documents, sampled by a hash of their id.
    It runs for ``steps`` batches, or more if needed to cover every sampled document.
    A sample that fits within ``spark.verdance.broadcastBytes`` is collected to the driver. A larger one stays on the
    executors, which compute the gradients for each step. Both paths produce the same weights.

    Labels other than 0 and 1, null ids and labels with no matching document are ignored. Duplicate ids are reduced
    to one example with the minimum label. If the examples contain only one class, the model always predicts that
    class. With no examples, it accepts any text containing at least one word.
    """
    texts_df = docs.select(
        F.col(id_col).alias("id"), encode_utf8(text_col).alias("text")
    )
    labels_df = labels.select(
        F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")
    )
    valid_labels_df = (
        labels_df.filter(F.col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    sample_df = (
        valid_labels_df.join(texts_df, "id", "left_semi")
        .orderBy(F.xxhash64("id", F.lit(seed)), "id")
        .limit(max_examples)
    )
    train_df = (
        texts_df.join(F.broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    examples = LookupTable(train_df, ["id"])
    if not examples.is_small:
        return _train_distributed(examples.table, steps, seed)
    rows = sorted(examples.table.collect())
    return train(
        [chunk_text(row.text) for row in rows],
        np.array([row.label for row in rows]),
        steps,
        seed,
    )


def score_quality(
    docs: DataFrame,
    model: ByteNetwork,
    *,
    text_col: str = "text",
    score_col: str = "score",
) -> DataFrame:
    """Add each text's predicted probability of label 1 as ``score_col``, without a shuffle.

    All rows are preserved, including duplicates. Null, empty and whitespace-only texts score 0, and long texts are
    not truncated. An existing column named ``score_col`` is overwritten.
    """

    def score_batch(texts: list[bytes]) -> dict:
        return {score_col: probabilities(model, texts)}

    return with_struct_fields(
        docs, map_text_to_struct(text_col, f"`{score_col}` double", score_batch)
    )


def filter_by_quality(
    docs: DataFrame,
    model: ByteNetwork,
    *,
    min_score: float = MIN_SCORE,
    text_col: str = "text",
) -> DataFrame:
    """Return the unchanged rows whose text scores at least ``min_score``.

    Texts with no words score 0. Duplicate rows are all kept or all dropped. No input column is overwritten,
    regardless of its name.
    """
    score_col = unique_column_name(docs, "score")
    scored_df = score_quality(docs, model, text_col=text_col, score_col=score_col)
    return scored_df.filter(F.col(score_col) >= min_score).drop(score_col)


def _train_distributed(examples_df: DataFrame, steps: int, seed: int) -> ByteNetwork:
    """Train with one Spark job per step, collecting one gradient per text in the batch regardless of text length."""
    label_rows = sorted(examples_df.select("id", "label").collect())
    n_partitions = min(
        BATCH_TEXTS, examples_df.sparkSession.sparkContext.defaultParallelism
    )
    schema = ", ".join(
        ["place bigint", *(f"{name} binary" for name in ByteNetwork._fields)]
    )

    def compute_batch_gradients(
        network: ByteNetwork, batch_indices: np.ndarray
    ) -> ByteNetwork:
        def compute_example_gradients(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (
                row
                for record_batch in record_batches
                for row in record_batch.to_pylist()
            ):
                gradients = text_gradients(
                    network, chunk_text(row["text"]), row["label"]
                )
                serialized = {
                    name: [gradient.tobytes()]
                    for name, gradient in gradients._asdict().items()
                }
                yield pa.record_batch({"place": [row["place"]], **serialized})

        def deserialize_gradients(serialized: list[bytes]) -> ByteNetwork:
            return ByteNetwork(
                *(
                    np.frombuffer(data).reshape(weights.shape)
                    for data, weights in zip(serialized, network)
                )
            )

        batch_ids = [label_rows[index].id for index in batch_indices]
        indexed_df = cached_df.select(
            (F.array_position(F.lit(batch_ids), F.col("id")) - 1).alias("place"),
            "label",
            "text",
        )
        gradient_rows = (
            indexed_df.filter(F.col("place") >= 0)
            .mapInArrow(compute_example_gradients, schema)
            .collect()
        )
        gradients_by_position = {
            position: deserialize_gradients(serialized)
            for position, *serialized in gradient_rows
        }
        return mean_gradients(
            [gradients_by_position[batch_ids.index(doc_id)] for doc_id in batch_ids]
        )

    with cached(examples_df.repartition(n_partitions, "id")) as cached_df:
        return train_with_adam(
            compute_batch_gradients,
            np.array([row.label for row in label_rows]),
            steps,
            seed,
        )
