"""Single, complete and average linkage distances between groups, computed in a few linear passes.

Every row is compared with a set of *representatives* of each group. The result is exact for a pair of groups if all
rows of either group are representatives. For two larger groups, the mean distance is estimated from random
representatives. The minimum or maximum is refined iteratively from both groups: the rows closest to that extreme
become the new representatives, until the distances converge.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from aislewise.operators.vectors.distances import iter_euclidean_distances, sum_by_label
from aislewise.operators.vectors.points import Batch, PointSet, hash_to_uniform

# The reduction function and initial value for each linkage.
REDUCTIONS = {
    "single": (np.minimum, np.inf),
    "complete": (np.maximum, 0.0),
    "average": (np.add, 0.0),
}

_REPRESENTATIVES_PER_PAIR = 32


class Representatives(NamedTuple):
    """Representative rows sorted by label, with the scores used to select them."""

    labels: np.ndarray
    scores: np.ndarray
    ids: np.ndarray
    matrix: np.ndarray

    def take(self, indices: np.ndarray) -> Representatives:
        """Return the rows selected by ``indices``."""
        return Representatives(*(array[indices] for array in self))


def select_lowest_scoring(
    points: PointSet, score_fn: Callable[[Batch], np.ndarray], k: int, n_rankings: int
) -> Representatives:
    """Select each group's ``k`` lowest-scoring rows per score column, breaking ties by smallest key, and deduplicate.

    ``n_rankings`` is the number of groups times the number of score columns, and is used to bound a task's result size.
    """

    def merge_lowest(*parts: tuple) -> tuple:
        rows = _concat_representatives(*parts)
        order = np.lexsort((rows.ids, rows.scores, rows.labels))
        labels = rows.labels[order]
        return tuple(
            rows.take(
                order[np.arange(len(order)) - np.searchsorted(labels, labels) < k]
            )
        )

    def select_from_batch(batch: Batch) -> list[tuple]:
        score_columns = score_fn(batch).reshape(len(batch.ids), -1).T
        return [
            merge_lowest((batch.labels[:, 0], scores, batch.ids, batch.matrix))
            for scores in score_columns
        ]

    result_bytes = n_rankings * k * 8 * (3 + len(points.features))
    selected = _concat_representatives(
        *points.aggregate(
            select_from_batch,
            lambda left, right: list(map(merge_lowest, left, right)),
            result_bytes,
        )
    )
    return selected.take(
        np.unique([selected.labels, selected.ids], axis=1, return_index=True)[1]
    )


def compute_linkage_distances(
    points: PointSet,
    n_groups: int,
    linkage: str,
    n_representatives: int,
    seed: int,
    close_in: bool = False,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairwise linkage distances and sizes of the ``n_groups`` non-empty groups in the first labeling.

    The diagonal holds the maximum (complete linkage) or mean (average linkage) distance within each group.
    ``close_in`` enables iterative refinement, which is only practical for a small number of groups.
    """

    def sum_by_group(batch: Batch) -> np.ndarray:
        return sum_by_label(
            batch.labels[:, 0],
            np.column_stack([np.ones(len(batch.ids)), batch.matrix]),
            n_groups,
        )

    def compute_initial_scores(batch: Batch) -> np.ndarray:
        if linkage == "complete":
            return -np.linalg.norm(batch.matrix - means[batch.labels[:, 0]], axis=1)
        return hash_to_uniform(batch.ids, seed)

    sums = points.aggregate(sum_by_group)
    sizes = sums[:, 0].astype(np.int64)
    means = sums[:, 1:] / sums[:, :1]
    representatives = select_lowest_scoring(
        points, compute_initial_scores, n_representatives, n_groups
    )
    distances = _aggregate_representative_distances(
        points, n_groups, representatives, linkage
    )
    if linkage == "average":
        distances /= np.maximum(sizes[:, None] - np.eye(n_groups), 1) * np.minimum(
            sizes, n_representatives
        )
        # Use the smaller group's representatives, since they cover a larger fraction of their group.
        rank = np.argsort(np.argsort(sizes, kind="stable"))
        return np.where(rank[:, None] >= rank, distances, distances.T), sizes

    combine = REDUCTIONS[linkage][0]
    is_sampled = sizes > n_representatives
    distances = combine(distances, distances.T)
    previous = None
    while (
        close_in
        and is_sampled.any()
        and (previous is None or not np.allclose(distances, previous, atol=0))
    ):
        representatives = _refine_representatives(
            points,
            n_groups,
            representatives.take(is_sampled[representatives.labels]),
            linkage,
        )
        refined = _aggregate_representative_distances(
            points,
            n_groups,
            representatives.take(is_sampled[representatives.labels]),
            linkage,
        )
        distances, previous = combine(distances, combine(refined, refined.T)), distances
    return distances, sizes


def _refine_representatives(
    points: PointSet, n_groups: int, representatives: Representatives, linkage: str
) -> Representatives:
    """Select each group's rows nearest to (single) or farthest from (complete) each other group's representatives."""
    sign = 1 if linkage == "single" else -1

    def compute_scores(batch: Batch) -> np.ndarray:
        return sign * np.vstack(
            [
                tile
                for _, tile in _iter_reduced_distances(
                    batch.matrix, representatives, linkage
                )
            ]
        )

    return select_lowest_scoring(
        points,
        compute_scores,
        _REPRESENTATIVES_PER_PAIR,
        n_groups * len(np.unique(representatives.labels)),
    )


def _aggregate_representative_distances(
    points: PointSet, n_groups: int, representatives: Representatives, linkage: str
) -> np.ndarray:
    """Aggregate distances from each group's rows to each group's representatives with the ``linkage`` reduction."""
    (combine, initial_value), represented_groups = REDUCTIONS[linkage], np.unique(
        representatives.labels
    )

    def aggregate_batch(batch: Batch) -> np.ndarray:
        distances = np.full(n_groups * n_groups, initial_value)
        for rows, tile in _iter_reduced_distances(
            batch.matrix, representatives, linkage
        ):
            combine.at(
                distances,
                (batch.labels[rows, :1] * n_groups + represented_groups).ravel(),
                tile.ravel(),
            )
        return distances.reshape(n_groups, n_groups)

    return points.aggregate(
        aggregate_batch, combine, result_bytes=8 * n_groups**2
    ).copy()


def _iter_reduced_distances(
    matrix: np.ndarray, representatives: Representatives, linkage: str
) -> Iterator[tuple[slice, np.ndarray]]:
    starts = np.unique(representatives.labels, return_index=True)[1]
    for rows, distances in iter_euclidean_distances(matrix, representatives.matrix):
        yield rows, REDUCTIONS[linkage][0].reduceat(distances, starts, axis=1)


def _concat_representatives(*parts: tuple) -> Representatives:
    return Representatives(*map(np.concatenate, zip(*parts)))
