"""The cube method of balanced sampling (Deville and Tillé, 2004) for two balancing variables.

``balancing_vars`` has one row per unit: its size, then its row count. The flight phase is a random walk on the
inclusion probabilities along directions that preserve both totals, each step continuing until a probability reaches
0 or 1. Every step preserves the probabilities in expectation. The landing phase rounds the two that may remain.
"""

from __future__ import annotations

from itertools import product

import numpy as np

_TOLERANCE = 1e-9
_OUTLIER_FACTOR = 6


def run_flight_phase(
    probs: np.ndarray,
    balancing_vars: np.ndarray,
    max_undecided: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Run the flight phase until at most ``max_undecided`` units are undecided. ``max_undecided`` must be at least 2.

    Outliers by size are decided first, while many other units can still compensate for them. The rest are updated
    in triples of similar size, vectorized over all triples.
    """
    probs = probs.copy()
    size_order = np.argsort(-balancing_vars[:, 0], kind="stable")
    outlier_threshold = _OUTLIER_FACTOR * balancing_vars[:, 0].mean()
    while (
        len(undecided := size_order[_is_fractional(probs[size_order])]) > max_undecided
    ):
        if balancing_vars[undecided[0], 0] > outlier_threshold:
            probs[undecided] = _step_first_unit(
                probs[undecided], balancing_vars[undecided], rng
            )
        else:
            triples = undecided[: len(undecided) // 3 * 3].reshape(-1, 3)
            probs[triples] = _step_triples(probs[triples], balancing_vars[triples], rng)
    return probs


def run_landing_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Decide the few remaining units, largest first, rounding the last two to minimize the error in total size."""
    probs = probs.copy()
    size_order = np.argsort(-balancing_vars[:, 0], kind="stable")
    while len(undecided := size_order[_is_fractional(probs[size_order])]) > 2:
        probs[undecided] = _step_first_unit(
            probs[undecided], balancing_vars[undecided], rng
        )

    roundings = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    size_error, row_error = np.abs(
        (roundings - probs[undecided]) @ balancing_vars[undecided]
    ).T
    best_index = np.lexsort((row_error, size_error))[0]
    best_roundings = roundings[
        np.isclose(size_error, size_error[best_index])
        & np.isclose(row_error, row_error[best_index])
    ]
    # Break ties at random, weighted by the inclusion probabilities of the selected units, so no unit is favoured.
    weights = best_roundings @ probs[undecided] + _TOLERANCE
    probs[undecided] = best_roundings[
        rng.choice(len(best_roundings), p=weights / weights.sum())
    ]
    return probs


def _step_first_unit(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step along the first movable unit's axis, projected onto the null space of the constraints.

    The other units compensate, moving less the closer their probabilities are to 0 or 1.
    """
    scale = np.sqrt(probs * (1 - probs))
    constraint_basis = np.linalg.qr(balancing_vars * scale[:, None]).Q
    pivot = np.flatnonzero((constraint_basis**2).sum(axis=1) < 1 - _TOLERANCE)[0]
    direction = (np.arange(len(probs)) == pivot) - constraint_basis @ constraint_basis[
        pivot
    ]
    return _random_step(probs, scale * direction, rng)


def _step_triples(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Step along each triple's null space, given by the cross product of its two constraints."""
    sizes = balancing_vars[..., 0]
    row_counts = balancing_vars[..., 1]
    directions = np.cross(sizes, row_counts)
    # If a triple's two constraints are collinear, any direction that preserves one also preserves the other.
    is_collinear = ~directions.any(axis=1)
    directions[is_collinear] = np.cross(row_counts[is_collinear], [0, 0, 1])
    return _random_step(probs, directions, rng)


def _is_fractional(probs: np.ndarray) -> np.ndarray:
    return (probs > 0) & (probs < 1)


def _random_step(
    probs: np.ndarray, directions: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row forward or backward along its direction to a face of the unit cube; the nearer is more likely."""
    with np.errstate(divide="ignore"):
        forward = (np.where(directions > 0, 1 - probs, probs) / np.abs(directions)).min(
            axis=-1, keepdims=True
        )
        backward = (
            np.where(directions > 0, probs, 1 - probs) / np.abs(directions)
        ).min(axis=-1, keepdims=True)
    is_forward = rng.random(forward.shape) * (forward + backward) < backward
    updated = probs + np.where(is_forward, forward, -backward) * directions
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, updated.round(), updated
    )
