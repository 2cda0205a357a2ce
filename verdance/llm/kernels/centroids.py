"""Sparse TF-IDF vectors of hashed character n-grams, and clustering by cosine similarity."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

FEATURE_BITS = 15
N_FEATURES = 1 << FEATURE_BITS
MAX_NGRAM = 3

_CHARACTERS_AT_ONCE = 1 << 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_KMEANS_ITERATIONS = 10
# ASCII digits, punctuation and control characters carry little language signal, so they are mapped to spaces.
_NON_LETTER_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)

SparseVector = tuple[np.ndarray, np.ndarray]


def count_ngrams(text: bytes) -> SparseVector:
    """Return the hashed features and counts of a whole text's lowercase 1- to 3-grams; empty if it has no letters."""
    normalized = text.translate(_NON_LETTER_TO_SPACE).decode(errors="replace")
    if not any(map(str.isalpha, normalized)):
        return np.empty(0, np.intp), np.empty(0, np.intp)
    code_points = np.frombuffer(
        f" {normalized.lower()} ".encode("utf-32-le"), np.uint32
    )
    is_non_space = code_points != ord(" ")
    code_points = code_points[
        np.concatenate([[True], is_non_space[1:] | is_non_space[:-1]])
    ]
    counts = np.zeros(N_FEATURES, np.intp)
    for start in range(0, len(code_points), _CHARACTERS_AT_ONCE):
        chunk = code_points[start : start + _CHARACTERS_AT_ONCE + MAX_NGRAM - 1]
        hashes = np.zeros(len(chunk) + 1, np.uint32)
        for shift in range(min(MAX_NGRAM, len(chunk))):
            hashes = (hashes[:-1] + chunk[shift:]) * _HASH_MULTIPLIER
            np.add.at(counts, hashes[:_CHARACTERS_AT_ONCE] >> (32 - FEATURE_BITS), 1)
    features = np.flatnonzero(counts != 0)
    return features, counts[features]


def tf_idf(text: bytes, idf: np.ndarray) -> SparseVector:
    """Return the text's L2-normalized TF-IDF vector, using sublinear (logarithmic) term frequencies."""
    features, counts = count_ngrams(text)
    weights = (1 + np.log(counts)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def cosine_similarities(vector: SparseVector, centroids: np.ndarray) -> np.ndarray:
    """Return the cosine similarity between a vector and each column of ``centroids``."""
    features, weights = vector
    return weights @ centroids.take(features, axis=0)


def spherical_kmeans(
    vectors: Sequence[SparseVector], n_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_clusters`` centroids as columns, and each vector's cosine similarity to the nearest one."""
    assignments = np.arange(len(vectors)) % n_clusters
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros((n_clusters, N_FEATURES))
        for (features, weights), cluster in zip(vectors, assignments):
            sums[cluster, features] += weights
        sums = sums[sums.any(axis=1)]
        centroids = np.ascontiguousarray(sums.T / np.linalg.norm(sums, axis=1))
        similarities = np.stack(
            [cosine_similarities(vector, centroids) for vector in vectors]
        )
        assignments = similarities.argmax(axis=1)
    return centroids, similarities.max(axis=1)
