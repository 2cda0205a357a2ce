"""Word-level document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a sliding window of words is the minimum hash of its k-grams. It depends only on the window's
content, so two texts that share a window also share its fingerprint. Adjacent windows usually have the same one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

BLOOM_SHIFTS = (40, 46, 52)
"""Shifts that extract the three bit positions a fingerprint sets in a Bloom filter word. Low bits select the word."""

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Words are runs of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

WindowFingerprint = tuple[int, int, int, list[str]]
"""``(fingerprint, window length, start word index, words)`` for a run of consecutive windows sharing a fingerprint."""


def winnow(
    texts: Sequence[bytes],
    window_lengths: Sequence[int],
    gram_words: int,
    bloom: np.ndarray | None = None,
) -> tuple[np.ndarray, list[list[WindowFingerprint]]]:
    """Return each text's word count and its fingerprints for every window length, filtered by ``bloom`` if given."""
    normalized = b" ".join([b"", *texts, b" " * 8]).translate(_NORMALIZATION_TABLE)
    in_word = np.frombuffer(normalized, np.uint8) != ord(" ")
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = word_bounds[::2], word_bounds[1::2]
    text_offsets = np.searchsorted(
        starts, np.cumsum([0, *(len(text) + 1 for text in texts)])
    )
    n_words = np.diff(text_offsets)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    hashes = _word_hashes(normalized, starts, ends)

    fingerprints: list[list[WindowFingerprint]] = [[] for _ in texts]
    for length in (length for length in window_lengths if length <= len(hashes)):
        minima = _window_minima(hashes, length, min(gram_words, length))
        window_text_ids = np.where(
            text_ids[: len(minima)] == text_ids[length - 1 :],
            text_ids[: len(minima)],
            -1,
        )
        is_new_run = (minima[1:] != minima[:-1]) | (
            window_text_ids[1:] != window_text_ids[:-1]
        )
        run_bounds = np.flatnonzero(np.concatenate([[True], is_new_run, [True]]))
        run_starts = run_bounds[:-1]
        run_ends = run_bounds[1:] - 1
        is_selected = (window_text_ids[run_starts] >= 0) & (
            bloom is None or _might_contain(bloom, minima[run_starts])
        )
        for first, last in zip(
            run_starts[is_selected].tolist(), run_ends[is_selected].tolist()
        ):
            words = [
                word.decode(errors="replace")
                for word in normalized[starts[first] : ends[last + length - 1]].split()
            ]
            fingerprints[window_text_ids[first]].append(
                (
                    int(minima[first]),
                    length,
                    first - int(text_offsets[window_text_ids[first]]),
                    words,
                )
            )
    return n_words, fingerprints


def count_words(text: bytes) -> int:
    """Count the words in a text, using the same tokenization as :func:`winnow`."""
    return len(text.translate(_NORMALIZATION_TABLE).split())


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    values = values * _HASH_MULTIPLIER
    return values ^ values >> np.uint64(32)


def _word_hashes(normalized: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by its length and its first and last eight bytes. A collision only costs an extra comparison."""
    uint64_view = np.ndarray(len(normalized) - 7, "<u8", normalized, strides=(1,))
    sizes = (ends - starts).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(sizes, 8))
    head = uint64_view[starts] << excess_bits >> excess_bits
    tail = uint64_view[np.maximum(starts, ends - 8)] << excess_bits
    return _mix_hashes(_mix_hashes(head + sizes) + tail)


def _window_minima(hashes: np.ndarray, length: int, gram_words: int) -> np.ndarray:
    n_grams = len(hashes) - gram_words + 1
    n_windows = len(hashes) - length + 1
    gram_hashes = reduce(
        lambda acc, x: acc * _HASH_MULTIPLIER + x,
        (hashes[offset:][:n_grams] for offset in range(gram_words)),
    )
    gram_hashes = _mix_hashes(gram_hashes).view(np.int64)
    return reduce(
        np.minimum,
        (gram_hashes[offset:][:n_windows] for offset in range(length - gram_words + 1)),
    )


def _might_contain(bloom: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    masks = reduce(
        np.bitwise_or, (1 << (fingerprints >> shift & 63) for shift in BLOOM_SHIFTS)
    )
    return bloom[fingerprints & len(bloom) - 1] & masks == masks
