"""Two variable-order Markov models over URL characters, and calibration of their likelihood ratio.

An n-gram is up to seven UTF-8 bytes packed into an integer below a leading 1 bit, so that n-grams of different
lengths never collide and dropping the last byte gives the context. Each prediction interpolates the longest known
context with successively shorter ones, using Witten-Bell smoothing.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from verdance.llm.kernels.arrays import expand_ranges, sigmoid

MAX_ORDER = 6
_START, _END = b"\xfe", b"\xff"  # never occur in valid UTF-8


def extract_ngrams(
    texts: Sequence[bytes], order: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """For each byte and end marker, return its text index and its n-grams with 0 to ``order`` bytes of context."""
    data = np.frombuffer(
        b"".join(_START * order + text + _END for text in texts), np.uint8
    ).astype(np.int64)
    lengths = np.array([len(text) + 1 for text in texts], np.int64)
    text_ids, positions = expand_ranges(np.cumsum(lengths + order) - lengths, lengths)
    packed, ngrams = 0, []
    for lag in range(order + 1):
        packed = packed | data[positions - lag] << 8 * lag
        ngrams.append(packed | 1 << 8 * (lag + 1))
    return text_ids, ngrams


def ngram_lookup_keys(texts: Sequence[bytes], order: int) -> np.ndarray:
    """Return the distinct lookup keys needed to score the texts: their n-grams and their negated contexts."""
    ngrams = np.unique(np.concatenate(extract_ngrams(texts, order)[1]))
    return np.concatenate([ngrams, -np.unique(ngrams >> 8)])


@dataclass(frozen=True)
class MarkovModelPair:
    """Sorted n-grams and contexts, with one weight column for accepted texts and one for rejected texts.

    An n-gram's probability is its ``direct`` weight plus its context's ``backoff`` weight times the probability of
    the next shorter n-gram.
    """

    order: int
    grams: np.ndarray
    direct: np.ndarray
    contexts: np.ndarray
    backoff: np.ndarray

    @classmethod
    def from_shares(
        cls, order: int, keys: np.ndarray, weights: np.ndarray
    ) -> MarkovModelPair:
        """Build the models from n-grams (positive keys, direct weights) and contexts (negative, backoff weights)."""
        sort_order = np.argsort(np.abs(keys))
        ngram_rows = sort_order[keys[sort_order] > 0]
        context_rows = sort_order[keys[sort_order] < 0]
        return cls(
            order,
            keys[ngram_rows],
            weights[ngram_rows],
            -keys[context_rows],
            weights[context_rows],
        )

    def probabilities(self, ngrams: Sequence[np.ndarray]) -> np.ndarray:
        """Return each byte's probability under both models, given its n-grams ordered shortest first."""
        probs = np.full((len(ngrams[0]), 2), 1 / 256)
        for ngram in ngrams:
            probs *= _lookup_sorted(self.contexts, self.backoff, ngram >> 8, 1.0)
            probs += _lookup_sorted(self.grams, self.direct, ngram, 0.0)
        return probs

    def log_ratios(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return each text's log-likelihood ratio of the rejected model to the accepted model, in nats per byte."""
        text_ids, ngrams = extract_ngrams(texts, self.order)
        accepted_probs, rejected_probs = self.probabilities(ngrams).T
        return np.bincount(
            text_ids, np.log(rejected_probs / accepted_probs)
        ) / np.bincount(text_ids)


def fit_calibration(
    ratios: np.ndarray, is_rejected: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram of ratios with balanced class weights, and return the slope and intercept.

    If either class is missing or the fitted slope isn't positive, fall back to using the ratio as the log odds.
    """
    class_sizes = np.bincount(is_rejected, counts, minlength=2)
    if not class_sizes.all():
        return 1.0, 0.0
    label_smoothing = 1 / (class_sizes.min() + 2)
    targets = np.where(is_rejected, 1 - label_smoothing, label_smoothing)
    weights = counts / class_sizes[is_rejected.astype(int)]
    inputs = np.column_stack([ratios, np.ones(len(ratios))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(inputs @ coefficients)
        hessian = (inputs.T * weights * fitted * (1 - fitted)) @ inputs + 1e-9 * np.eye(
            2
        )
        coefficients += np.linalg.solve(
            hessian, inputs.T @ (weights * (targets - fitted))
        )
    return (
        (float(coefficients[0]), float(coefficients[1]))
        if coefficients[0] > 0
        else (1.0, 0.0)
    )


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray | float:
    if not len(keys):
        return default
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where((keys[indices] == query_keys)[:, None], values[indices], default)
