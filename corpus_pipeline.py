"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes a Spark session, the output of the previous stage, and the directory of corpus tables. All but the
last preserve the input columns. Every stage processes texts of any length without truncation, passes extra columns
through regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdance.llm.decontamination import drop_contaminated
from verdance.llm.mixing import apply_mix, cyclic_weights, plan_mix
from verdance.llm.near_duplicates import drop_near_duplicates
from verdance.llm.quality import filter_by_quality
from verdance.llm.queries import N_SHARDS, SOURCE_WEIGHTS, train_quality_model
from verdance.llm.sharding import assign_shards
from verdance.llm.tables import read_corpus_table
from verdance.sources.storage import fresh_folder
from verdance.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Null, empty and blank texts are rejected. A score of exactly 0.7 passes, and duplicate rows are all kept or all
    dropped. Nulls in other columns have no effect.
    """
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates.

    Null ids sort last, and only one copy of a duplicate row is kept. Null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item.

    Null and empty texts are kept, and null or empty items match nothing. A row with a null id is evaluated on its own
    text, and duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), window_words=10
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting each document zero to three times with its original id.

    A null source is treated as a separate source and sorts last. A null text has zero words, a null id is treated
    like any other id, and duplicate rows share one sampling decision.
    """
    return apply_mix(
        docs,
        plan_mix(
            docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_repeats=3
        ),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, replacing any existing columns with those names.

    A null text is treated as empty. Identical texts go to the same shard, and each duplicate row gets its own slot.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared scratch storage and reading it back."""
    scratch_dir = fresh_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
