"""A small byte-level convolutional network for text classification.

Each text is split into overlapping chunks. Every chunk goes through a convolution, max pooling and a hidden layer,
and the hidden activations are averaged over all chunks to produce one probability. Pooling per chunk lets the
network detect what a span of text lacks, such as variety, as well as what it contains.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from verdance.llm.kernels.arrays import sigmoid

CHUNK_BYTES = 128
CHUNK_STRIDE = 120
FILTER_WIDTH = 5
N_FILTERS = 32
N_HIDDEN = 24
BATCH_TEXTS = 32

_PAD_BYTE = b"\xff"  # never occurs in valid UTF-8
_CHUNK_BATCH_SIZE = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.02


class ByteNetwork(NamedTuple):
    """Network weights. ``filters[k, byte]`` is the contribution of a byte at offset ``k`` to each filter's output."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def chunk_text(text: bytes) -> np.ndarray:
    """Split a text into one or more chunks (rows), overlapping so that every filter window fits inside one."""
    data = np.frombuffer(text.ljust(CHUNK_BYTES, _PAD_BYTE), np.uint8)
    last_start = len(data) - CHUNK_BYTES
    return sliding_window_view(data, CHUNK_BYTES)[
        [*range(0, last_start, CHUNK_STRIDE), last_start]
    ]


def probabilities(network: ByteNetwork, texts: Sequence[bytes]) -> np.ndarray:
    """Predict the probability of label 1 for each text from all its chunks; 0 for empty or whitespace-only texts."""
    chunks, text_ids = _stack_chunks([chunk_text(text) for text in texts])
    chunk_logits = [
        _hidden_activations(
            network,
            _convolve(network, chunks[start : start + _CHUNK_BATCH_SIZE]).max(axis=0),
        )
        @ network.output
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
    ]
    return _aggregate_chunk_logits(network, np.concatenate(chunk_logits), text_ids) * [
        bool(text) and not text.isspace() for text in texts
    ]


def train(
    examples: Sequence[np.ndarray], labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train the network on chunked texts."""

    def compute_gradients(network: ByteNetwork, batch: np.ndarray) -> ByteNetwork:
        return loss_gradients(
            network, [examples[index] for index in batch], labels[batch]
        )

    return train_with_adam(compute_gradients, labels, steps, seed)


def train_with_adam(
    gradient_fn: Callable[[ByteNetwork, np.ndarray], ByteNetwork],
    labels: np.ndarray,
    steps: int,
    seed: int,
) -> ByteNetwork:
    """Minimize cross-entropy with Adam. ``gradient_fn`` receives the weights and a batch of indices into ``labels``.

    Examples are shuffled each epoch and sampled without replacement. ``steps`` is increased if needed to complete
    at least one epoch.

    With single-class labels the network always predicts that class. With no labels it always predicts 1.
    """
    rng = np.random.default_rng(seed)
    network = ByteNetwork(
        filters=rng.normal(0, 0.1, (FILTER_WIDTH, 256, N_FILTERS)).astype(np.float32),
        hidden=rng.normal(0, N_FILTERS**-0.5, (N_FILTERS, N_HIDDEN)),
        hidden_bias=np.zeros(N_HIDDEN),
        output=np.zeros(N_HIDDEN),
        output_bias=np.zeros(1),
    )
    if len(np.unique(labels)) < 2:
        return network._replace(
            output_bias=np.array([np.inf if labels.all() else -np.inf])
        )

    steps = max(steps, -(-len(labels) // BATCH_TEXTS))
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    shuffled_indices = np.concatenate(
        [
            rng.permutation(len(labels))
            for _ in range(steps * BATCH_TEXTS // len(labels) + 1)
        ]
    )
    for step in range(1, steps + 1):
        gradients = gradient_fn(
            network, shuffled_indices[(step - 1) * BATCH_TEXTS : step * BATCH_TEXTS]
        )
        learning_rate = _LEARNING_RATE * min(step / 30, 1 - step / (steps + 1))
        for weights, gradient, (first_moment, second_moment) in zip(
            network, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            update = (
                first_moment
                / (1 - 0.9**step)
                / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-5)
            )
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def loss_gradients(
    network: ByteNetwork, examples: Sequence[np.ndarray], labels: np.ndarray
) -> ByteNetwork:
    """Compute the gradient of the mean cross-entropy with respect to each weight."""
    return mean_gradients(
        [
            text_gradients(network, chunks, label)
            for chunks, label in zip(examples, labels)
        ]
    )


def mean_gradients(gradients: Sequence[ByteNetwork]) -> ByteNetwork:
    """Average per-text gradients into a batch gradient."""
    return ByteNetwork(
        *(sum(per_text) / len(gradients) for per_text in zip(*gradients))
    )


def text_gradients(
    network: ByteNetwork, chunks: np.ndarray, label: float
) -> ByteNetwork:
    """Compute one text's cross-entropy gradient, accumulating over batches of chunks to bound memory use."""
    gradients = _chunk_logit_gradients(network, chunks[:_CHUNK_BATCH_SIZE])
    for start in range(_CHUNK_BATCH_SIZE, len(chunks), _CHUNK_BATCH_SIZE):
        for gradient, batch_gradient in zip(
            gradients,
            _chunk_logit_gradients(network, chunks[start : start + _CHUNK_BATCH_SIZE]),
        ):
            gradient += batch_gradient
    # Chunk logits are linear in the output weights, so their sum can be recovered from that gradient.
    error = (
        sigmoid(
            gradients.output @ network.output / len(chunks) + network.output_bias[0]
        )
        - label
    )
    for gradient in gradients:
        gradient *= error / len(chunks)
    return gradients


def _chunk_logit_gradients(network: ByteNetwork, chunks: np.ndarray) -> ByteNetwork:
    """Compute the gradient of the summed chunk logits, each including the output bias."""
    feature_maps = _convolve(network, chunks)
    pooled = feature_maps.max(axis=0)
    # Find the first position of each maximum; argmax is three times slower along this axis.
    distance_to_end = np.arange(len(feature_maps), 0, -1, dtype=np.uint8)[:, None, None]
    max_positions = len(feature_maps) - (
        (feature_maps == pooled) * distance_to_end
    ).max(axis=0)
    activations = _hidden_activations(network, pooled)

    grad_hidden = network.output * (1 - activations**2)
    grad_pooled = grad_hidden @ network.hidden.T
    offsets = np.arange(FILTER_WIDTH)[:, None, None]
    window_bytes = chunks.take(
        np.arange(len(chunks))[:, None] * CHUNK_BYTES + max_positions + offsets
    )
    flat_indices = (
        (offsets * 256 + window_bytes) * N_FILTERS + np.arange(N_FILTERS)
    ).ravel()
    grad_values = np.tile(grad_pooled.ravel(), FILTER_WIDTH)
    grad_filters = np.bincount(flat_indices, grad_values, network.filters.size).reshape(
        network.filters.shape
    )
    n_chunks = np.array([len(chunks)], float)
    return ByteNetwork(
        grad_filters,
        pooled.T @ grad_hidden,
        grad_hidden.sum(0),
        activations.sum(0),
        n_chunks,
    )


def _stack_chunks(examples: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the chunks of several texts, and return them with the text index of each chunk."""
    return np.concatenate(examples), np.repeat(
        np.arange(len(examples)), [len(chunks) for chunks in examples]
    )


def _convolve(network: ByteNetwork, chunks: np.ndarray) -> np.ndarray:
    """Apply the convolution, returning an array of shape (position, chunk, filter)."""
    bytes_by_position = np.ascontiguousarray(chunks.T, np.intp)
    n_positions = CHUNK_BYTES - FILTER_WIDTH + 1
    feature_maps = network.filters[0].take(bytes_by_position[:n_positions], axis=0)
    for offset in range(1, FILTER_WIDTH):
        feature_maps += network.filters[offset].take(
            bytes_by_position[offset : offset + n_positions], axis=0
        )
    return feature_maps


def _hidden_activations(network: ByteNetwork, pooled: np.ndarray) -> np.ndarray:
    return np.tanh(pooled @ network.hidden + network.hidden_bias)


def _aggregate_chunk_logits(
    network: ByteNetwork, chunk_logits: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    return sigmoid(
        np.bincount(text_ids, chunk_logits) / np.bincount(text_ids)
        + network.output_bias
    )
