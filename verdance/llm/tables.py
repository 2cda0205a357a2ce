"""Readers for the corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). Each may have extra columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from verdance.scaling.staging import ensure_min_partitions


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents with enough partitions for CPU-bound jobs to use all cores, even with few input files."""
    return ensure_min_partitions(read_corpus_table(spark, data_dir, "documents"))
