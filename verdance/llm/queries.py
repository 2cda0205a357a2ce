"""Predefined queries that run the corpus operators on full tables in a corpus data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from verdance.llm.archive_reader import (
    read_index_entries,
    read_records,
    resolve_revisits,
)
from verdance.llm.archive_writer import write_archives
from verdance.llm.columns import null_to_empty, encode_utf8
from verdance.llm.decontamination import find_contamination
from verdance.llm.filter_audit import audit_filters
from verdance.llm.infilling import LINES, fill_in_middle, restore_text
from verdance.llm.kernels.byte_network import ByteNetwork
from verdance.llm.language_id import fit_language_model, identify_languages
from verdance.llm.license_templates import MENTION_TEMPLATES, NOTICE_TEMPLATES
from verdance.llm.licenses import scan_licenses
from verdance.llm.mixing import cyclic_weights, plan_mix
from verdance.llm.near_duplicates import find_near_duplicate_groups
from verdance.llm.neighbours import find_nearest_neighbours
from verdance.llm.quality import MIN_SCORE, fit_quality_model, score_quality
from verdance.llm.sharding import assign_shards
from verdance.llm.signals import compute_text_signals
from verdance.llm.tables import read_corpus_table, read_documents
from verdance.llm.token_counts import count_tokens, read_vocabulary
from verdance.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from verdance.scaling.lookup import lookup_join
from verdance.sources.storage import fresh_folder

SOURCE_WEIGHTS = (5, 2, 1)
N_SHARDS = 40
TOKEN_LIMIT = 512
URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)


def train_quality_model(spark: SparkSession, data_dir: str) -> ByteNetwork:
    """Train the quality model on three quarters of the labels, holding out the rest."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_quality_holdout())
    return fit_quality_model(read_corpus_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scored = score_quality(
        read_documents(spark, data_dir), train_quality_model(spark, data_dir)
    )
    predicted = (F.col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id",
        _is_quality_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan = plan_mix(
        docs, cyclic_weights(docs, SOURCE_WEIGHTS), budget_share=1.0, max_repeats=3
    )
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 2.
    """
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    return groups.select(
        F.col("id").alias("doc_id"),
        fingerprint_hex,
        F.col("group_id").alias("component_id"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth embedding."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    ).withColumnRenamed("id", "vec_id")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a model trained on the URLs that match a rule."""
    classified = filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag low-confidence predictions, training on two thirds of the corpus."""
    docs = read_documents(spark, data_dir)
    held_out = _fold_id(3) == 1
    return identify_languages(docs, fit_language_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest_language").alias("lang_pred"),
        F.col("similarity").alias("score"),
        (F.col("language") != F.col("nearest_language")).alias("rejected"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    vocabulary = read_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.octet_length(null_to_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 10-grams from benchmark items, and hash the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_matched_words = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    item_aggs = {
        "n_items": F.count("item_id"),
        "items_sha256": F.sha2(
            _to_sorted_csv(F.collect_list(F.col("item_id").cast("string"))), 256
        ),
    }
    return find_contamination(
        docs, benchmark, window_words=10, item_summary=item_aggs
    ).select(
        F.col("id").alias("doc_id"),
        "n_words",
        n_matched_words.alias("n_hit"),
        *item_aggs,
        (F.size("spans") > 0).alias("contaminated"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document. The base columns cover only name mentions of MIT, Apache and GPL."""
    scanned = scan_licenses(
        read_documents(spark, data_dir), MENTION_TEMPLATES + NOTICE_TEMPLATES
    )
    mentions = F.filter(
        "licenses", lambda match: match["template"] < len(MENTION_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(mentions).cast("long").alias("n_base"),
        F.array_min(mentions["start"]).alias("first_word"),
        F.array_max(mentions["start"]).alias("last_word"),
        _to_sorted_csv(mentions["label"]).alias("base_labels"),
        _to_sorted_csv(F.col("licenses")["label"]).alias("labels"),
        F.coalesce(F.array_max(F.col("licenses")["score"]), F.lit(0.0)).alias("score"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards balanced by byte size, and add a checksum of its text."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(encode_utf8("text"))
    )
    balance_by = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to each document at line boundaries, and hash the output and the restored text."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return fill_in_middle(
        docs, unit=LINES, percent=100, suffix_first_percent=50, seed=7
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore_text("output", "form"), 256).alias("restored_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to ZIP-packaged web archives with deduplicated payloads, then read each record back."""
    packages = write_archives(
        read_corpus_table(spark, data_dir, "pages"), fresh_folder(spark, "web-archives")
    )
    derived_cols = {
        "page_id": F.col("page_id").cast("long"),
        "payload_bytes": F.octet_length("payload").cast("long"),
    }
    records = read_records(read_index_entries(packages)).withColumns(derived_cols)
    record_metadata = records.select(
        *derived_cols, "payload_digest", "record_type", "record_id", "refers_to_record"
    )
    return resolve_revisits(record_metadata, *derived_cols).select(
        "page_id",
        F.coalesce("payload_bytes", "original.payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents removed per language under every ordering of five filters, with good and toxic subtotals.

    The filters reject documents that are short (A), are repetitive (B), have too many capitals (C), contain a
    symbol (D), or are duplicates (E).
    """
    n_words = F.col("n_words")
    fail_conditions = {
        "A": n_words < 100,
        "B": 100 * F.col("n_distinct_words") < 80 * n_words,
        "C": 100 * F.col("n_capitals") > 10 * F.col("n_chars"),
        "D": F.col("has_symbol"),
        "E": F.col("is_repeat"),
    }
    labels = read_corpus_table(spark, data_dir, "labels").groupBy(
        F.col("doc_id").alias("id")
    )
    flags = labels.agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    signals = compute_text_signals(read_documents(spark, data_dir), lang=F.col("lang"))
    labelled = lookup_join(signals, flags.filter("good OR toxic"), ["id"], "left")
    return audit_filters(
        labelled,
        fail_conditions,
        F.col("lang"),
        {"good": F.col("good"), "toxic": F.col("toxic")},
    )


def _fold_id(n_folds: int) -> Column:
    """Assign each document a deterministic fold by hashing its id. Null ids go to fold 0."""
    return F.crc32(encode_utf8(F.col("doc_id").cast("string"))) % n_folds


def _is_quality_holdout() -> Column:
    return _fold_id(4) == 2


def _to_sorted_csv(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
