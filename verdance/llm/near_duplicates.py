"""Near-duplicate detection with SimHash: transitively group texts whose fingerprints are close in Hamming distance."""

from __future__ import annotations

from itertools import repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from verdance.llm.batches import map_text_to_struct
from verdance.llm.columns import unique_column_name
from verdance.llm.components import connected_components
from verdance.llm.decisions import document_key
from verdance.llm.hamming_links import find_hamming_edges
from verdance.llm.kernels.pigeonhole import CODE_BITS, unpack_bits
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import materialize, materialize_and_measure

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = np.iinfo(np.uint16).max


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text. A bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """

    def compute_fingerprints(texts: list[bytes]) -> dict:
        bit_matrix = np.stack([_majority_bits(text, shingle_words) for text in texts])
        return {
            "code": np.packbits(bit_matrix, axis=1, bitorder="little")
            .view(np.int64)
            .ravel()
        }

    return map_text_to_struct(text, "code bigint", compute_fingerprints)["code"]


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    bucket_limit: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` and ``group_id``, the minimum id in its connected component.

    Two fingerprints are connected if their Hamming distance is at most ``max_distance``, and every such pair is
    found. Fingerprints are deduplicated before the search. ``bucket_limit`` only controls when a skewed bucket gets
    its own partitions.

    Texts with no words all have fingerprint 0 and therefore form a group. Duplicate input rows each produce an output
    row. Null ids are ignored when taking the minimum, so ``group_id`` is null only if every id in the group is null.
    Other columns are not read, and empty input produces an empty result.
    """
    fingerprints_df = materialize(
        docs.select(
            F.col(id_col).alias("id"), simhash(text_col, shingle_words).alias("code")
        )
    )
    distinct_df = fingerprints_df.groupBy("code").agg(
        F.min("id").alias("least_id"), F.count("*").alias("n_rows")
    )
    codes_df, stats = materialize_and_measure(distinct_df, n_codes=F.count("*"))
    edges_df = find_hamming_edges(
        codes_df.select("code"), stats["n_codes"], max_distance, bucket_limit
    )

    components_df = lookup_join(
        codes_df, connected_components(edges_df).toDF("code", "root"), ["code"], "left"
    )
    duplicates_df = components_df.filter("root IS NOT NULL OR n_rows > 1").withColumn(
        "root", F.coalesce("root", "code")
    )
    group_ids_df = lookup_join(
        duplicates_df,
        duplicates_df.groupBy("root").agg(F.min("least_id").alias("group_id")),
        ["root"],
    )
    grouped_df = lookup_join(
        fingerprints_df, group_ids_df.select("code", "group_id"), ["code"], "left"
    )
    return grouped_df.select(
        "id",
        F.col("code").alias("fingerprint"),
        F.coalesce("group_id", "id").alias("group_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one unchanged row per near-duplicate group: the one with the smallest id, nulls last.

    Rows are keyed by id and text together. If several rows share that key, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "key")
    keyed_df = docs.withColumn(key_col, document_key(id_col, text_col))
    groups_df = find_near_duplicate_groups(
        keyed_df,
        shingle_words=shingle_words,
        max_distance=max_distance,
        id_col=key_col,
        text_col=text_col,
    )
    key_counts_df = groups_df.groupBy(
        F.col("id").alias(key_col), (F.col("id") == F.col("group_id")).alias("stays")
    ).count()
    duplicate_lookup = LookupTable(
        key_counts_df.filter("NOT stays OR count > 1"),
        [key_col],
        n_repeated=F.count_if("stays"),
    )
    deduplicated_df = duplicate_lookup.part(F.lit(True)).join(keyed_df, "left_anti")
    if duplicate_lookup.facts["n_repeated"]:
        deduplicated_df = deduplicated_df.union(
            duplicate_lookup.part(F.col("stays"))
            .join(keyed_df, "left_semi")
            .dropDuplicates([key_col])
        )
    return deduplicated_df.drop(key_col)


def _majority_bits(text: bytes, shingle_words: int) -> np.ndarray:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(CODE_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bit_counts += unpack_bits(hashes[start : start + _SHINGLE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return 2 * bit_counts > len(hashes)
