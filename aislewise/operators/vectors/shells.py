"""Bulk pruning of distant centres when the same rows are compared against many sets of centres.

A *shell* is a group of rows at a similar distance from the same pivot. If the hyperplane bisecting a candidate centre
and a reference centre near the pivot lies outside the shell, all of the shell's rows are nearer to the reference.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from aislewise.operators.vectors.distances import (
    COARSE_ROUNDING_TOLERANCE,
    nearest_centre,
    sum_by_label,
)

ROWS_PER_PIVOT = 2048
ROWS_PER_SHELL = 768

# Below this many pivots or total centres, building shells costs more than it saves.
MIN_PIVOTS = 6
MIN_CENTRES = 4_096


class ShellIndex:
    """An index that groups ``matrix`` rows into shells when there are enough rows and ``centres`` to justify it."""

    def __init__(self, matrix: np.ndarray, centres: int) -> None:
        self.members = [np.arange(len(matrix))]
        self._pivots = None
        if len(matrix) < MIN_PIVOTS * ROWS_PER_PIVOT or centres < MIN_CENTRES:
            return
        pivots = matrix[::ROWS_PER_PIVOT]
        for _ in range(2):
            assignments = nearest_centre(matrix, pivots)[0]
            sizes = np.bincount(assignments, minlength=len(pivots))
            pivots = (
                sum_by_label(assignments, matrix, len(pivots))[sizes > 0]
                / sizes[sizes > 0, None]
            )
        assignments, distances = nearest_centre(matrix, pivots)
        order = np.lexsort((distances, assignments))
        cells = np.split(order, np.flatnonzero(np.diff(assignments[order])) + 1)
        self.members = [
            rows
            for cell in cells
            for rows in np.array_split(cell, math.ceil(len(cell) / ROWS_PER_SHELL))
        ]
        outermost = [rows[-1] for rows in self.members]
        self._pivots = pivots
        self._owners = assignments[outermost]
        self._radii = distances[outermost, None]

    def contenders(
        self, centres: np.ndarray, origin: np.ndarray, k: int = 1
    ) -> Iterator[np.ndarray]:
        """Return, per shell, the indices of the centres that may be among the ``k`` nearest for any of its rows.

        A centre is pruned only if its margin exceeds single-precision rounding error, measured from ``origin``.
        """
        if self._pivots is None:
            return iter([np.arange(len(centres))])
        pivots = self._pivots - origin
        centres = centres - origin
        norms = (centres**2).sum(axis=1)
        scores = norms - 2 * pivots @ centres.T
        pivot_idx = np.arange(len(pivots))
        norm_bound = (
            np.linalg.norm(pivots, axis=1)[self._owners, None] + self._radii
        ) ** 2
        pruned, remaining_scores = True, scores.copy()
        for _ in range(k):
            nearest_idx = remaining_scores.argmin(axis=1)
            remaining_scores[pivot_idx, nearest_idx] = np.inf
            norm_sums = norms + norms[nearest_idx, None]
            margin = (
                scores
                - scores[pivot_idx, nearest_idx, None]
                - COARSE_ROUNDING_TOLERANCE * norm_sums
            )
            centre_distances = np.sqrt(
                np.maximum(norm_sums - 2 * centres[nearest_idx] @ centres.T, 0.0)
            )
            pruned &= (
                margin[self._owners]
                > 2 * self._radii * centre_distances[self._owners]
                + COARSE_ROUNDING_TOLERANCE * norm_bound
            )
        return map(np.flatnonzero, ~pruned)
