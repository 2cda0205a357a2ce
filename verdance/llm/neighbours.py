"""Approximate nearest neighbour search by inner product, using multi-index hashing and exact reranking.

A single index covers all vectors. Each hash table is partitioned into cells by the leading bits of its substring, and
a query's binary code is shuffled only to the cells it probes. The search uses binary codes only. The float vectors
are joined to the candidates afterwards and reranked block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from verdance.llm.kernels.multi_index import (
    CODE_BITS,
    BinaryEncoder,
    IndexLayout,
    hamming_distances,
    rank_by_distance,
    project_to_unit_sphere,
)
from verdance.scaling.lookup import LookupTable, lookup_join
from verdance.scaling.staging import (
    materialize,
    materialize_and_measure,
    repartition_by_keys,
)
from verdance.sources.tables import empty_table

_CALIBRATION_QUERIES = 200
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict(query_id=pa.int64(), id=pa.list_(pa.int64()), bits=pa.list_(pa.int16()))
)


class CandidateLists(NamedTuple):
    """Candidate ``ids`` to rerank per ``query_id`` and ``cell``, where ``cell`` is the id's hash modulo ``n_blocks``."""

    rows: DataFrame
    n_blocks: int


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    recall: float = 0.97,
    sample_rows: int = 8192,
    cell_rows: int = 8192,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours as ``query_id``, one-based ``rank``, ``id`` and ``score``.

    The score is the double-precision inner product of the original vectors, with ties broken by ascending id. A query
    never matches its own id. If there are at most ``k`` other vectors, all of them are returned.

    The binary encoder is trained on at most ``sample_rows`` vectors. A brute-force search of all vectors for up to 200
    queries then calibrates how many candidates must be reranked to reach ``recall``. Each query's Hamming radius is
    expanded until it contains that many candidates. Each task searches about ``cell_rows`` codes at a time.

    Ids must be integers. Rows are ignored if the id is null or the vector is null, empty, all zeros, or contains null
    or non-finite components. Duplicate ids are deduplicated by keeping the minimum vector. For identical vectors, only
    the ``k + 1`` smallest ids are indexed, since no other id could win a tie. Shorter vectors are zero-padded. Other
    columns are not read, and the result is empty if there are no queries or no vectors.
    """
    vector = F.col("vector")
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    stat_exprs = {
        "n_rows": F.count("*"),
        "width": F.max(F.size(vector)),
        "scale": F.sqrt(F.max(_dot(vector, vector))),
    }
    eligible_df = (
        _valid_vectors(vectors, id_col, vector_col)
        .withColumn("nth", duplicate_rank)
        .where(F.col("nth") <= k + 1)
    )
    corpus_df, corpus_stats = materialize_and_measure(
        eligible_df.drop("nth"), **stat_exprs
    )
    queries_df, query_stats = materialize_and_measure(
        _valid_vectors(queries, id_col, vector_col), **stat_exprs
    )
    if not corpus_stats["n_rows"] or not query_stats["n_rows"]:
        return empty_table(
            vectors.sparkSession, "query_id bigint, rank int, id bigint, score double"
        )

    dim = max(corpus_stats["width"], query_stats["width"])
    scale = corpus_stats["scale"]
    encoder = BinaryEncoder.learn(
        project_to_unit_sphere(
            _vectors_to_matrix(
                _sample_by_hash(corpus_df, sample_rows, seed)["vector"], dim
            ),
            scale,
        ),
        seed,
    )
    index_df = materialize(
        _coalesce_partitions(corpus_df, corpus_stats["n_rows"], cell_rows).withColumn(
            "code", _encode_vector(encoder, dim, scale)
        )
    )
    probes_df = materialize(
        _coalesce_partitions(queries_df, query_stats["n_rows"], cell_rows).withColumn(
            "code", _encode_vector(encoder, dim, None)
        )
    )
    min_candidates, radii = _calibrate_search(
        index_df, _sample_by_hash(probes_df, _CALIBRATION_QUERIES, seed), dim, k, recall
    )
    layout = IndexLayout.for_size(corpus_stats["n_rows"], cell_rows)
    n_blocks = ceil(corpus_stats["n_rows"] / cell_rows)
    candidates = find_hamming_candidates(
        probes_df, index_df, layout, min_candidates, radii, cell_rows, n_blocks
    )
    scored_df = _rerank(candidates, queries_df, corpus_df, dim, k, cell_rows)
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return scored_df.select("query_id", rank.alias("rank"), "id", "score").where(
        F.col("rank") <= k
    )


def find_hamming_candidates(
    queries: DataFrame,
    index: DataFrame,
    layout: IndexLayout,
    min_candidates: int,
    estimated_radii: list[int],
    cell_rows: int,
    n_blocks: int = 1,
) -> CandidateLists:
    """Return, for each query, all ids within the smallest Hamming radius containing at least ``min_candidates`` ids.

    Both DataFrames must have ``id`` and ``code`` columns. The radius grows in rounds, and each round searches only
    the queries that still need more candidates. Of the ``estimated_radii`` that share a per-table substring radius,
    only the largest is searched. Matches are stored as one list per query and distance, and the cumulative list
    lengths determine each query's final radius.
    """
    planned_radii = {
        radius // layout.n_tables: radius for radius in sorted(estimated_radii)
    }.values()
    entries_df = _assign_cells(index, layout, layout.n_tables - 1)
    match_dfs, prev_radius = [], -1
    for radius in chain(
        planned_radii,
        count(max(planned_radii) + layout.n_tables // 2, layout.n_tables // 2),
    ):
        cells = _group_by_salted_cell(
            entries_df, _assign_cells(queries, layout, radius), cell_rows
        )
        match_dfs.append(
            materialize(
                _group_by_distance(
                    _search_cells(cells, layout, prev_radius, radius, min_candidates),
                    min_candidates,
                )
            )
        )
        id_lists_df = reduce(DataFrame.union, match_dfs)
        cumulative_count = F.sum("count").over(
            Window.partitionBy("query_id").orderBy("bits")
        )
        counts_df = id_lists_df.select("query_id", "bits", F.size("ids").alias("count"))
        satisfied_df = counts_df.withColumn("held", cumulative_count).where(
            F.col("held") >= min_candidates
        )
        radius_lookup = LookupTable(
            satisfied_df.groupBy("query_id").agg(F.min("bits").alias("radius")),
            ["query_id"],
        )
        pending_df = radius_lookup.join(
            queries.selectExpr("id AS query_id", "code"), "left_anti"
        ).toDF("id", "code")
        (queries, stats), prev_radius = (
            materialize_and_measure(pending_df, n_short=F.count("*")),
            radius,
        )
        if not stats["n_short"]:
            break
        if radius >= CODE_BITS:
            raise ValueError(f"the index holds fewer than {min_candidates} codes")
    return CandidateLists(
        _group_by_block(
            radius_lookup.join(id_lists_df).where(F.col("bits") <= F.col("radius")),
            n_blocks,
        ),
        n_blocks,
    )


def _group_by_distance(matches_df: DataFrame, min_candidates: int) -> DataFrame:
    """Merge the matches from all cells into ``ids`` lists per ``query_id`` and Hamming distance (``bits``).

    A list that spans Arrow batches is emitted as multiple rows. A code is pruned if at least ``min_candidates`` others
    are strictly closer, since it must then lie outside the query's final radius.
    """

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids, query_indices = np.unique(
                batch["query_id"].to_numpy(), return_inverse=True
            )
            query_indices = np.repeat(
                query_indices, pc.list_value_length(batch["id"]).to_numpy()
            )
            ids, distances = (
                pc.list_flatten(batch[name]).to_numpy() for name in ("id", "bits")
            )
            is_candidate = (
                rank_by_distance(query_indices, distances, len(query_ids))
                < min_candidates
            )
            yield _pack_id_lists(
                query_ids[query_indices[is_candidate]],
                distances[is_candidate],
                ids[is_candidate],
                "bits",
            )

    sorted_df = repartition_by_keys(matches_df, "query_id").sortWithinPartitions(
        "query_id"
    )
    return sorted_df.mapInArrow(
        merge_matches, "query_id bigint, bits smallint, ids array<bigint>"
    )


def _group_by_block(id_lists_df: DataFrame, n_blocks: int) -> DataFrame:
    """Regroup each query's ``ids`` into one list per block, with the block id in ``cell``."""

    def split_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = np.repeat(
                batch["query_id"].to_numpy(),
                pc.list_value_length(batch["ids"]).to_numpy(),
            )
            yield _pack_id_lists(
                query_ids,
                *(pc.list_flatten(batch[name]).to_numpy() for name in ("cells", "ids")),
                "cell",
            )

    assigned_df = id_lists_df.select(
        "query_id",
        "ids",
        F.transform("ids", lambda key: _block_id(key, n_blocks)).alias("cells"),
    )
    partial_lists_df = assigned_df.mapInArrow(
        split_by_block, "query_id bigint, cell bigint, ids array<bigint>"
    )
    return partial_lists_df.groupBy("query_id", "cell").agg(
        F.flatten(F.collect_list("ids")).alias("ids")
    )


def _pack_id_lists(
    query_ids: np.ndarray, keys: np.ndarray, ids: np.ndarray, key_name: str
) -> pa.RecordBatch:
    """Build a record batch with one ``ids`` list per distinct (query, key) pair."""
    order = np.lexsort((keys, query_ids))
    query_ids = query_ids[order]
    keys = keys[order]
    is_group_start = np.ones(len(ids), bool)
    is_group_start[1:] = (query_ids[1:] != query_ids[:-1]) | (keys[1:] != keys[:-1])
    id_lists = pa.ListArray.from_arrays(
        np.append(np.flatnonzero(is_group_start), len(ids)), ids[order]
    )
    return pa.record_batch(
        {
            "query_id": query_ids[is_group_start],
            key_name: keys[is_group_start],
            "ids": id_lists,
        }
    )


def _rerank(
    candidates: CandidateLists,
    queries: DataFrame,
    corpus_df: DataFrame,
    dim: int,
    k: int,
    cell_rows: int,
) -> DataFrame:
    """Return the top ``k`` of each candidate list. Query vectors are shuffled once per block, not once per candidate."""

    def score_block(rows: pa.Table) -> pa.Table:
        probes = rows.filter(rows["is_probe"])
        block = rows.filter(pc.invert(rows["is_probe"])).sort_by("id")
        ids = block["id"].to_numpy()
        vectors = _vectors_to_matrix(block["vector"], dim)
        results = []
        for query_id, query_vector, candidate_ids in zip(
            probes["id"].to_pylist(),
            _vectors_to_matrix(probes["vector"], dim),
            probes["ids"],
        ):
            other_ids = np.setdiff1d(
                candidate_ids.values.to_numpy(), query_id, assume_unique=True
            )
            positions = np.minimum(np.searchsorted(ids, other_ids), len(ids) - 1)
            positions = positions[ids[positions] == other_ids]
            scores = (vectors[positions] * query_vector).sum(axis=1)
            top_k = np.lexsort((positions, -scores))[:k]
            results.append(
                (np.full(len(top_k), query_id), ids[positions[top_k]], scores[top_k])
            )
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            names=["query_id", "id", "score"],
        )

    probes_df = lookup_join(
        candidates.rows.withColumnRenamed("query_id", "id"), queries, ["id"]
    )
    entries_df = corpus_df.withColumn(
        "cell", _block_id(F.col("id"), candidates.n_blocks)
    )
    blocks = _group_by_salted_cell(entries_df, materialize(probes_df), cell_rows)
    return blocks.applyInArrow(score_block, "query_id bigint, id bigint, score double")


def _calibrate_search(
    index: DataFrame, sample_queries: pa.Table, dim: int, k: int, recall: float
) -> tuple[int, list[int]]:
    """Return the candidate count needed to reach ``recall`` on the sample, and each query's radius for that count."""
    query_ids = sample_queries["id"].to_numpy()
    query_vectors = _vectors_to_matrix(sample_queries["vector"], dim)
    query_codes = _codes_to_numpy(sample_queries)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histograms = np.zeros((len(query_ids), CODE_BITS + 1), np.int64)
        scores = np.empty((len(query_ids), 0))
        distances = np.empty((len(query_ids), 0), np.int16)
        for batch in batches:
            batch_distances = hamming_distances(query_codes, _codes_to_numpy(batch))
            histograms += [
                np.bincount(row, minlength=CODE_BITS + 1) for row in batch_distances
            ]
            batch_scores = query_vectors @ _vectors_to_matrix(batch["vector"], dim).T
            batch_scores[query_ids[:, None] == batch["id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, batch_scores])
            distances = np.hstack([distances, batch_distances])
            top_k = np.argpartition(-scores, min(k, scores.shape[1]) - 1)[:, :k]
            scores = np.take_along_axis(scores, top_k, 1)
            distances = np.take_along_axis(distances, top_k, 1)
        if scores.size:
            yield pa.record_batch(
                dict(
                    id=query_ids,
                    counts=list(histograms),
                    scores=list(scores),
                    bits=list(distances),
                )
            )

    def merge_partials(partials: pa.Table) -> pa.Table:
        histograms, scores, distances = (
            pc.list_flatten(partials[name]).to_numpy()
            for name in ("counts", "scores", "bits")
        )
        cumulative_counts = np.concatenate(
            [[0], histograms.reshape(-1, CODE_BITS + 1).sum(axis=0).cumsum()]
        )
        return pa.table(
            {
                "held": [cumulative_counts[1:]],
                "ranks": [
                    1
                    + cumulative_counts[distances[np.lexsort((distances, -scores))[:k]]]
                ],
            }
        )

    partials_df = index.mapInArrow(
        scan_partition,
        "id bigint, counts array<bigint>, scores array<double>, bits array<smallint>",
    )
    query_stats = (
        partials_df.groupBy("id")
        .applyInArrow(merge_partials, "held array<bigint>, ranks array<bigint>")
        .collect()
    )
    rank_cutoff = np.quantile(
        [rank for row in query_stats for rank in row.ranks], recall, method="higher"
    )
    min_candidates = min(max(int(rank_cutoff), 4 * (k + 1)), query_stats[0].held[-1])
    return min_candidates, [
        int(np.searchsorted(row.held, min_candidates)) for row in query_stats
    ]


def _coalesce_partitions(df: DataFrame, n_rows: int, rows_per_task: int) -> DataFrame:
    """Coalesce small partitions to reduce overhead, since codes pass through Python twice per search round."""
    return df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            ceil(n_rows / rows_per_task),
        )
    )


def _assign_cells(df: DataFrame, layout: IndexLayout, radius: int) -> DataFrame:
    def explode_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_indices, cells in layout.visits(_codes_to_numpy(batch), radius):
                yield batch.take(row_indices).append_column("cell", pa.array(cells))

    return df.select("id", "code").mapInArrow(
        explode_cells, "id bigint, code array<bigint>, cell bigint"
    )


def _group_by_salted_cell(
    entries_df: DataFrame, probes_df: DataFrame, cell_rows: int
) -> GroupedData:
    """Group both sides by ``cell``. In skewed cells, each side is salted and replicated across the other's salts."""
    is_probe = F.col("is_probe")
    tagged_df = entries_df.withColumn("is_probe", F.lit(False))
    combined_df = tagged_df.unionByName(
        probes_df.withColumn("is_probe", F.lit(True)), allowMissingColumns=True
    )
    side_filters = {"entry_lot": ~is_probe, "probe_lot": is_probe}
    salt_counts = (
        F.ceil(F.count_if(is_side) / (2 * cell_rows)).alias(salt_col)
        for salt_col, is_side in side_filters.items()
    )
    salted_df = lookup_join(
        combined_df,
        combined_df.groupBy("cell")
        .agg(*salt_counts)
        .where("entry_lot > 0 AND probe_lot > 0"),
        ["cell"],
    )
    for salt_col, is_side in side_filters.items():
        salts = F.when(is_side, F.array(F.pmod(F.xxhash64("id"), salt_col))).otherwise(
            F.sequence(F.lit(0), F.col(salt_col) - 1)
        )
        salted_df = salted_df.withColumn(salt_col, F.explode(salts))
    return repartition_by_keys(salted_df, "cell", *side_filters).groupBy(
        "cell", *side_filters
    )


def _search_cells(
    cells: GroupedData,
    layout: IndexLayout,
    prev_radius: int,
    radius: int,
    min_candidates: int,
) -> DataFrame:
    """Return, per query and cell, the ids and distances of codes with ``prev_radius < distance <= radius``."""

    def search_cell(rows: pa.Table) -> pa.Table:
        probes = rows.filter(rows["is_probe"])
        entries = rows.filter(pc.invert(rows["is_probe"]))
        cell = rows["cell"][0].as_py()
        query_ids = probes["id"].to_numpy()
        ids = entries["id"].to_numpy()
        batches = []
        for query_indices, entry_indices, distances in layout.search(
            cell,
            _codes_to_numpy(entries),
            _codes_to_numpy(probes),
            radius,
            min_candidates,
        ):
            is_new = distances.astype(np.int16) > prev_radius
            matched_queries, starts = np.unique(
                query_indices[is_new], return_index=True
            )
            offsets = np.append(starts, is_new.sum())
            list_arrays = (
                pa.ListArray.from_arrays(offsets, values[is_new])
                for values in (ids[entry_indices], distances.astype(np.int16))
            )
            batches.append(
                pa.record_batch(
                    [query_ids[matched_queries], *list_arrays],
                    schema=_SEARCH_RESULT_SCHEMA,
                )
            )
        return pa.Table.from_batches(batches, _SEARCH_RESULT_SCHEMA).combine_chunks()

    return cells.applyInArrow(search_cell, from_arrow_schema(_SEARCH_RESULT_SCHEMA))


def _block_id(key: Column, n_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_blocks))


def _valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors_df = df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.isnotnull("id")
        & is_finite
        & F.exists("vector", lambda component: component != 0)
    )
    return vectors_df.where(is_valid).groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_by_hash(df: DataFrame, n_rows: int, seed: int) -> pa.Table:
    return df.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(n_rows).toArrow()


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda a, b: a.cast("double") * b)
    return F.aggregate(
        products, F.lit(0.0), lambda acc, product: acc + F.coalesce(product, F.lit(0.0))
    )


def _encode_vector(encoder: BinaryEncoder, dim: int, scale: float | None) -> Column:
    @F.arrow_udf("array<bigint>")
    def encode(vectors: pa.Array) -> pa.Array:
        codes = encoder.encode(
            project_to_unit_sphere(_vectors_to_matrix(vectors, dim), scale)
        ).view(np.int64)
        return pa.ListArray.from_arrays(
            np.arange(len(codes) + 1) * codes.shape[1], codes.ravel()
        )

    return encode("vector")


def _codes_to_numpy(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["code"])
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, CODE_BITS // 64)
    )


def _vectors_to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
