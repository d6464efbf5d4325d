"""k-means with multiple restarts that need no extra passes over the data.

MLlib fits one model from one initialisation per run, so twenty restarts for ten values of k would scan the table
thousands of times. Here the restarts run on the table's micro-clusters. Only the best result for each k is refined on
all rows, and all values of k share each pass.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from aislewise.operators.clustering.partition import (
    Partition,
    fit_micro_clusters,
    assign_partitions,
)
from aislewise.operators.vectors.points import PointSet

MAX_ITERATIONS = 10_000


def fit_kmeans(
    points: PointSet,
    cluster_counts: Sequence[int],
    seed: int,
    num_restarts: int = 20,
    tolerance: float = 0.005,
    summary: Partition | None = None,
) -> list[Partition]:
    """Fit one partition for each k in ``cluster_counts``. Fewer than k distinct rows yield fewer clusters.

    A fit converges when every centre is within ``tolerance`` of its cluster's mean. The tolerance is scaled down by the
    RMS cluster radius if that is below 1. Pass ``summary`` to reuse precomputed micro-clusters.
    """
    summary = fit_micro_clusters(points, seed) if summary is None else summary
    if not len(summary):
        return [summary for _ in cluster_counts]

    active_centres = {
        k: _select_initial_centres(summary, min(k, len(summary)), seed, num_restarts)
        for k in cluster_counts
    }
    models = {}
    for _ in range(MAX_ITERATIONS):
        models |= zip(
            active_centres, assign_partitions(points, list(active_centres.values()))
        )
        active_centres = {
            k: models[k].means
            for k in active_centres
            if not _has_converged(models[k], tolerance)
        }
        if not active_centres:
            break
    else:
        raise RuntimeError(
            f"k-means for k={list(active_centres)} was still moving after {MAX_ITERATIONS} passes."
        )
    return [models[k] for k in cluster_counts]


def inertia(model: Partition) -> float:
    """Return the sum of squared distances from the training rows to their centres."""
    squared_shifts = ((model.means[model.owners] - model.centres) ** 2).sum(axis=1)
    return float(model.scatter.sum() + model.sizes[model.owners] @ squared_shifts)


def _has_converged(model: Partition, tolerance: float) -> bool:
    rms_radius = np.sqrt(model.scatter.sum() / model.sizes.sum())
    return np.linalg.norm(
        model.means - model.centres, axis=1
    ).max() <= tolerance * np.clip(rms_radius, 1e-9, 1.0)


def _select_initial_centres(
    summary: Partition, k: int, seed: int, num_restarts: int
) -> np.ndarray:
    origin = np.median(summary.means, axis=0)
    means = summary.means - origin
    weights = summary.sizes.astype(float)
    rng = np.random.default_rng([seed, k])
    runs = [
        _run_lloyd(means, weights, _init_kmeans_plus_plus(means, weights, k, rng))
        for _ in range(num_restarts)
    ]
    return origin + min(
        runs,
        key=lambda centres: weights @ _squared_distances(means, centres).min(axis=1),
    )


def _init_kmeans_plus_plus(
    means: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run greedy k-means++: at each step, sample candidates by squared distance and keep the one minimising inertia."""
    centre_indices = [rng.choice(len(means), p=weights / weights.sum())]
    min_sq_distances = _squared_distances(means, means[centre_indices])[:, 0]
    while len(centre_indices) < k:
        sampling_weights = weights * np.maximum(min_sq_distances, np.finfo(float).tiny)
        sampling_weights[centre_indices] = 0.0
        candidates = rng.choice(
            len(means), 2 + int(np.log(k)), p=sampling_weights / sampling_weights.sum()
        )
        candidate_sq_distances = np.minimum(
            min_sq_distances[:, None], _squared_distances(means, means[candidates])
        )
        best = (weights @ candidate_sq_distances).argmin()
        centre_indices.append(candidates[best])
        min_sq_distances = candidate_sq_distances[:, best]
    return means[centre_indices]


def _run_lloyd(
    means: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    labels = None
    for _ in range(MAX_ITERATIONS):
        previous_labels = labels
        labels = _squared_distances(means, centres).argmin(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        membership = (labels == np.arange(len(centres))[:, None]) * weights
        cluster_weights = membership.sum(axis=1, keepdims=True)
        centres = np.divide(
            membership @ means,
            cluster_weights,
            out=centres.copy(),
            where=cluster_weights > 0,
        )
    return centres


def _squared_distances(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (
        np.einsum("ij,ij->i", means, means)[:, None]
        - 2 * means @ centres.T
        + (centres**2).sum(axis=1)
    )
