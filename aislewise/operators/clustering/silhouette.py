"""Silhouette scores using Euclidean distance. MLlib's evaluator uses squared distances, so its scores differ.

A row's silhouette is ``(b - a) / max(a, b)``, where ``a`` is its mean distance to the rest of its group and ``b`` its
smallest mean distance to another group. It is 0 for singleton groups and when both distances are 0. This module
estimates the mean in linear time; :mod:`~aislewise.operators.clustering.silhouette_exact` scores every row.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.clustering.partition import Partition
from aislewise.operators.clustering.silhouette_rows import build_distributed_scorer
from aislewise.operators.encoding import with_category_index
from aislewise.operators.vectors.distances import (
    iter_euclidean_distances,
    iter_approx_squared_distances,
    sum_by_label,
)
from aislewise.operators.vectors.points import Batch, PointSet

ANCHORS = 2048
TOLERANCE = 0.01
GROUPS_IN_MEMORY = 65_536
SUMS_PER_PASS = 1 << 21


class SilhouetteScore(NamedTuple):
    """A labeling's number of labelled rows, number of clusters (excluding noise) and mean silhouette."""

    rows: int
    clusters: int
    silhouette: float | None


class _GroupStats(NamedTuple):
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray


def score_labeling(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    seed: int,
    noise: object = None,
    tolerance: float = TOLERANCE,
) -> SilhouetteScore:
    """Estimate the mean silhouette of rows with a non-null ``label``, within ``tolerance`` at three standard errors.

    Rows labelled ``noise`` are scored as an extra group but do not count as a cluster. The silhouette is ``None``
    with fewer than two clusters. Any number of groups is supported.
    """
    labelled_df = df.dropna(subset=label)
    groups_df = labelled_df.select(label).distinct()
    label_values = sorted(row[0] for row in groups_df.take(GROUPS_IN_MEMORY + 1))
    if len(label_values) > GROUPS_IN_MEMORY:
        clusters = (
            groups_df.filter(F.col(label) != noise)
            if isinstance(noise, type(label_values[0]))
            else groups_df
        )
        with PointSet.of(
            labelled_df.withColumn("_group", F.xxhash64(label)),
            key,
            features,
            ["_group"],
        ) as points:
            exact_scorer = build_distributed_scorer(
                labelled_df, key, features, F.xxhash64(label)
            )
            (mean,) = _estimate_to_tolerance(
                points, lambda anchors: [exact_scorer(anchors)], seed, tolerance
            )
        return SilhouetteScore(points.count, clusters.count(), mean)

    clusters = len(label_values) - (noise in label_values)
    with PointSet.of(
        with_category_index(labelled_df, label, label_values, "_group"),
        key,
        features,
        ["_group"],
    ) as points:
        if clusters < 2:
            return SilhouetteScore(points.count, clusters, None)
        (mean,) = _estimate(
            points, [_compute_group_stats(points, len(label_values))], seed, tolerance
        )
    return SilhouetteScore(points.count, clusters, mean)


def score_partitions(
    points: PointSet,
    partitions: Sequence[Partition],
    seed: int,
    tolerance: float = TOLERANCE,
) -> list[float | None]:
    """Estimate the mean silhouette of each partition fitted on ``points``, sharing the distance computations."""
    scorable_mask = [np.count_nonzero(partition.sizes) > 1 for partition in partitions]
    scorable = [
        partition
        for partition, is_scorable in zip(partitions, scorable_mask)
        if is_scorable
    ]
    if not scorable:
        return [None for _ in partitions]
    labelled = points.labelled([partition.labels for partition in scorable])
    scores = iter(
        _estimate(
            labelled,
            [_GroupStats(p.sizes, p.means, p.scatter) for p in scorable],
            seed,
            tolerance,
        )
    )
    return [next(scores) if is_scorable else None for is_scorable in scorable_mask]


def _compute_group_stats(points: PointSet, count: int) -> _GroupStats:
    def sum_moments(batch: Batch) -> np.ndarray:
        moments = np.column_stack(
            [np.ones(len(batch.ids)), (batch.matrix**2).sum(axis=1), batch.matrix]
        )
        return sum_by_label(batch.labels[:, 0], moments, count)

    sums = points.aggregate(sum_moments)
    sizes = sums[:, 0]
    means = sums[:, 2:] / sums[:, :1]
    return _GroupStats(
        sizes, means, np.maximum(sums[:, 1] - sizes * (means**2).sum(axis=1), 0.0)
    )


def _estimate(
    points: PointSet, labelings: Sequence[_GroupStats], seed: int, tolerance: float
) -> list[float]:
    """Estimate each labeling's mean silhouette with a regression estimator.

    Sampled anchor rows are scored exactly against all rows. Every row also gets an approximate score from
    root-mean-square distances, derived from the group means and scatter. The two scores are strongly correlated,
    so the approximation serves as a control variate that corrects for the anchors' sampling error.
    """

    def compute_approx_scores(batch: Batch) -> np.ndarray:
        return np.array(
            [
                _approximate_silhouettes(batch.matrix, *labeling)
                for labeling in zip(batch.labels.T, labelings)
            ]
        )

    def iter_adjusted_scores(anchors: Batch) -> Iterator[np.ndarray]:
        n_passes = math.ceil(
            len(anchors.ids)
            * sum(len(groups.sizes) for groups in labelings)
            / SUMS_PER_PASS
        )
        chunks = (
            Batch(*arrays)
            for arrays in zip(*(np.array_split(array, n_passes) for array in anchors))
        )
        exact_scores = np.hstack(
            [_anchor_silhouettes(points, chunk, labelings) for chunk in chunks]
        )
        for exact, approx, approx_mean in zip(
            exact_scores, compute_approx_scores(anchors), approx_means
        ):
            deviations = approx - approx.mean()
            slope = np.clip(
                deviations @ exact / (deviations @ deviations or 1.0), 0.0, 2.0
            )
            yield exact + slope * (approx_mean - approx)

    approx_means = (
        points.aggregate(lambda batch: compute_approx_scores(batch).sum(axis=1))
        / points.count
    )
    return _estimate_to_tolerance(points, iter_adjusted_scores, seed, tolerance)


def _estimate_to_tolerance(
    points: PointSet,
    score_anchors: Callable[[Batch], Iterable[np.ndarray]],
    seed: int,
    tolerance: float,
) -> list[float]:
    """Return the mean anchor scores, growing the sample until three standard errors are within ``tolerance``."""
    sample_size = ANCHORS
    while True:
        anchors = points.sample(sample_size, seed)
        scores = np.array(list(score_anchors(anchors)))
        if (
            9 * scores.var(axis=1).max() * (1 / len(anchors.ids) - 1 / points.count)
            <= tolerance**2
        ):
            return np.clip(scores.mean(axis=1), -1.0, 1.0).tolist()
        sample_size *= 4


def _anchor_silhouettes(
    points: PointSet, anchors: Batch, labelings: Sequence[_GroupStats]
) -> np.ndarray:
    offsets = np.cumsum([0, *(len(groups.sizes) for groups in labelings)])
    anchor_matrix = anchors.matrix

    def sum_distances(batch: Batch) -> np.ndarray:
        totals = np.zeros((offsets[-1], len(anchor_matrix)))
        for rows, distances in iter_euclidean_distances(batch.matrix, anchor_matrix):
            group_ids, inverse = np.unique(
                batch.labels[rows] + offsets[:-1], return_inverse=True
            )
            membership = np.zeros((len(group_ids), len(distances)))
            membership[
                inverse.reshape(len(distances), -1), np.arange(len(distances))[:, None]
            ] = 1.0
            totals[group_ids] += membership @ distances
        return totals

    scores = []
    sums = points.aggregate(
        sum_distances, result_bytes=8 * offsets[-1] * len(anchor_matrix)
    )
    for totals, labels, groups in zip(
        np.split(sums, offsets[1:-1]), anchors.labels.T, labelings
    ):
        intra_dist = totals[labels, np.arange(len(labels))] / np.maximum(
            groups.sizes[labels] - 1, 1
        )
        scores.append(
            _compute_silhouettes(
                intra_dist, totals.T / np.maximum(groups.sizes, 1), labels, groups.sizes
            )
        )
    return np.array(scores)


def _approximate_silhouettes(
    matrix: np.ndarray, labels: np.ndarray, groups: _GroupStats
) -> np.ndarray:
    scores = np.empty(len(matrix))
    for rows, squared, _ in iter_approx_squared_distances(matrix, groups.means):
        distances = np.sqrt(
            np.maximum(squared, 0.0) + groups.scatter / np.maximum(groups.sizes, 1)
        )
        intra_dist = distances[np.arange(len(distances)), labels[rows]]
        scores[rows] = _compute_silhouettes(
            intra_dist, distances, labels[rows], groups.sizes
        )
    return scores


def _compute_silhouettes(
    intra_dist: np.ndarray,
    group_dists: np.ndarray,
    labels: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    is_other_group = (np.arange(len(sizes)) != labels[:, None]) & (sizes > 0)
    inter_dist = np.where(is_other_group, group_dists, np.inf).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(intra_dist)),
        where=(max_dist > 0) & (sizes[labels] > 1),
    )
