"""Tests for multi-index Hamming search and nearest-neighbour recall against brute-force search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tests.builders import collect_sorted_rows, table
from tests.llm.corpora import read_pandas_table, with_conflicting_columns
from verdance.llm import queries
from verdance.llm.kernels.multi_index import (
    BinaryEncoder,
    IndexLayout,
    hamming_distances,
    project_to_unit_sphere,
)
from verdance.llm.neighbours import find_hamming_candidates, find_nearest_neighbours

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vectors(distribution: str, count: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(3)
    noise = rng.normal(size=(count, 48))
    return {
        "round": noise / np.linalg.norm(noise, axis=1, keepdims=True),
        "clustered": rng.normal(size=(25, 48))[rng.integers(25, size=count)]
        + 0.3 * noise,
        "uneven lengths": noise * rng.lognormal(0, 0.7, (count, 1)),
        "off centre": noise + 2,
    }[distribution]


def validate_and_compute_recall(
    result, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Assert that ranks, scores and ordering are correct, then return recall@k."""
    results_per_query = np.array(collect_sorted_rows(result)).reshape(
        len(query_ids), k, 4
    )
    n_hits = 0
    for query_id, (result_query_ids, ranks, ids, scores) in zip(
        query_ids, results_per_query.transpose(0, 2, 1)
    ):
        dot_products = vectors @ vectors[query_id]
        dot_products[query_id] = -np.inf
        assert set(result_query_ids) == {query_id} and ranks.tolist() == list(
            range(1, k + 1)
        )
        assert (
            scores == pytest.approx(dot_products[ids.astype(int)], rel=1e-12)
            and (np.diff(scores) <= 0).all()
        )
        n_hits += len(np.intersect1d(ids, np.argsort(-dot_products)[:k]))
    return n_hits / (k * len(query_ids))


def encode_vectors(vectors: np.ndarray) -> np.ndarray:
    return BinaryEncoder.learn(project_to_unit_sphere(vectors[:8192]), seed=0).encode(
        project_to_unit_sphere(vectors)
    )


@pytest.mark.parametrize(
    "layout",
    [IndexLayout(8, 0), IndexLayout(12, 3), IndexLayout(16, 16), IndexLayout(24, 11)],
)
@pytest.mark.parametrize("radius", [0, 9, 27])
def test_probing_retrieves_every_code_within_radius_once(layout, radius):
    codes = encode_vectors(make_vectors("clustered", 300))
    cells = defaultdict(lambda: ([], []))
    pairs = []
    for side, visits in enumerate(
        [layout.visits(codes, layout.n_tables - 1), layout.visits(codes[:9], radius)]
    ):
        for row_idx, cell in (
            pair for arrays in visits for pair in zip(*map(np.ndarray.tolist, arrays))
        ):
            cells[cell][side].append(row_idx)
    for cell, (indexed_ids, query_ids) in (
        (cell, sides) for cell, sides in cells.items() if all(sides)
    ):
        for query_idx, code_idx, _ in layout.search(
            cell, codes[indexed_ids], codes[query_ids], radius, len(codes)
        ):
            pairs += [
                (query_ids[a], indexed_ids[b]) for a, b in zip(query_idx, code_idx)
            ]
    distances = np.bitwise_count(codes[:9, None] ^ codes).sum(axis=2)
    assert sorted(pairs) == list(map(tuple, np.argwhere(distances <= radius)))


def test_radius_expands_until_enough_candidates_even_in_skewed_cells(spark):
    codes = encode_vectors(make_vectors("clustered", 600))
    codes[::3] = codes[0]
    codes_df = table(
        spark, "id bigint, code array<bigint>", enumerate(codes.view(np.int64).tolist())
    )
    distances = np.bitwise_count(codes[:200, None] ^ codes).sum(axis=2)
    expected = np.argwhere(distances <= np.sort(distances, axis=1)[:, 5, None])
    candidates = find_hamming_candidates(
        codes_df.where("id < 200"),
        codes_df,
        IndexLayout(8, 3),
        6,
        [20],
        cell_rows=30,
        n_blocks=3,
    )
    assert collect_sorted_rows(
        candidates.rows.selectExpr("query_id", "explode(ids)")
    ) == list(map(tuple, expected))


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_candidate_lists_are_complete_without_explode(
    spark, setting, capsys, batch_rows
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    codes = encode_vectors(make_vectors("round", 300))
    codes_df = table(
        spark, "id bigint, code array<bigint>", enumerate(codes.view(np.int64).tolist())
    )
    distances = np.bitwise_count(codes[:10, None] ^ codes).sum(axis=2)
    radii = np.sort(distances, axis=1)[:, 99]
    candidates_df = find_hamming_candidates(
        codes_df.where("id < 10"),
        codes_df,
        IndexLayout(8, 0),
        100,
        radii.tolist(),
        300,
        n_blocks=2,
    ).rows
    candidates_df.explain()
    assert "Generate" not in capsys.readouterr().out
    candidate_lists = collect_sorted_rows(candidates_df)
    assert [row[:2] for row in candidate_lists] == [
        (query_id, block) for query_id in range(10) for block in range(2)
    ]
    pairs = sorted(
        (query_id, candidate_id)
        for query_id, _, ids in candidate_lists
        for candidate_id in ids
    )
    assert pairs == list(map(tuple, np.argwhere(distances <= radii[:, None])))


@pytest.mark.parametrize("count", [10_000, 40_000])
def test_query_on_clustered_vectors_probes_about_one_cell_per_table(count):
    rng = np.random.default_rng(count)
    layout = IndexLayout.for_size(count, 256)
    codes = encode_vectors(
        np.tile(rng.normal(size=(count // 100, 48)), (100, 1))
        + 0.2 * rng.normal(size=(count, 48))
    )
    radius = int(np.sort(hamming_distances(codes[:20], codes), axis=1)[:, 44].max())
    assert (
        sum(len(cells) for _, cells in layout.visits(codes[:1], radius))
        <= layout.n_tables
        < 2**layout.prefix_bits
    )


def test_learned_rotation_quantises_better_than_random_rotation():
    points = project_to_unit_sphere(make_vectors("clustered"))
    encoder = BinaryEncoder.learn(points, seed=0)
    centred = points - encoder.centre
    random_rotation = np.linalg.qr(
        np.random.default_rng(4).normal(size=encoder.rotation.T.shape)
    ).Q.T
    assert encoder.rotation @ encoder.rotation.T == pytest.approx(np.eye(49), abs=1e-4)
    assert (
        np.abs(centred @ encoder.rotation).mean()
        > 1.05 * np.abs(centred @ random_rotation).mean()
    )


@pytest.mark.parametrize(
    "shape", ["round", "clustered", "uneven lengths", "off centre"]
)
def test_recall_across_cells(spark, shape):
    vectors = make_vectors(shape)
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        embeddings_df.where("vec_id % 50 = 0"),
        embeddings_df,
        10,
        sample_rows=1100,
        cell_rows=500,
    )
    assert validate_and_compute_recall(result, vectors, range(0, 3000, 50), 10) >= 0.93


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    vectors = make_vectors("round", 900)
    vectors[::3] = vectors[0]
    embeddings_df = table(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result = find_nearest_neighbours(
        embeddings_df.where("vec_id = 6"), embeddings_df, 4, cell_rows=200
    )
    assert collect_sorted_rows(result, "rank", "id") == [
        (1, 0),
        (2, 3),
        (3, 9),
        (4, 12),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [-3.0, -1.0]),
        (3, [4.0]),
        (4, [1e-200, 0.0, 1e-200]),
    ]
    embeddings_df = with_conflicting_columns(
        table(
            spark,
            EMBEDDINGS_SCHEMA,
            [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)],
        )
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(
            embeddings_df.where("vec_id = 1 OR vec_id >= 10"), embeddings_df, 20
        )
    ) == [
        (1, 1, 3, 4.0),
        (1, 2, 4, 1e-200),
        (1, 3, 2, -5.0),
    ]


def test_returns_no_rows_without_queries_or_other_vectors(spark):
    single_df = table(spark, EMBEDDINGS_SCHEMA, [(1, [1.0])])
    empty_df = table(spark, EMBEDDINGS_SCHEMA, [])
    assert [
        collect_sorted_rows(find_nearest_neighbours(*inputs, 3))
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [[]] * 3


def test_embedding_neighbours_query_recall(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    vectors = np.stack(
        read_pandas_table(dataset_dir, "embeddings").sort_values("vec_id").embedding
    ).astype(float)
    assert (
        validate_and_compute_recall(
            queries.embedding_neighbours(spark, dataset_dir),
            vectors,
            range(0, len(vectors), 20),
            20,
        )
        >= 0.95
    )
