"""Principal component analysis. MLlib's PCA neither centres rows before projecting nor fixes component signs."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.operators.vectors.points import Batch, PointSet


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length principal axes in descending order of variance, each signed so its largest loading is positive."""

    features: tuple[str, ...]
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray

    def coordinates(self, n_components: int) -> list[Column]:
        """Return column expressions ``pc1``, ``pc2``, ... that project a row onto the first ``n_components`` axes."""
        centred = [
            F.col(name) - mean for name, mean in zip(self.features, self.mean.tolist())
        ]
        return [
            reduce(
                add, (value * loading for value, loading in zip(centred, axis))
            ).alias(f"pc{component_no}")
            for component_no, axis in enumerate(
                self.axes[:n_components].tolist(), start=1
            )
        ]

    def explained(self, axis: int) -> float | None:
        """Return the explained variance ratio of one axis, or ``None`` if the total variance is zero."""
        total = self.variances.sum()
        return float(self.variances[axis] / total) if total else None


def fit_principal_axes(points: PointSet) -> PrincipalAxes:
    """Fit all principal axes from the covariance matrix, computed in a single pass."""
    n_features = len(points.features)
    if not points.count:
        return PrincipalAxes(
            points.features,
            np.zeros(n_features),
            np.eye(n_features),
            np.zeros(n_features),
        )

    count, mean, scatter = points.aggregate(_compute_batch_moments, _merge_moments)
    variances, axes = np.linalg.eigh(scatter / count)
    variances = np.maximum(variances[::-1], 0.0)
    axes = axes.T[::-1]
    largest_loadings = axes[
        np.arange(n_features), np.abs(axes).round(12).argmax(axis=1)
    ]
    return PrincipalAxes(
        points.features, mean, axes * np.sign(largest_loadings)[:, None], variances
    )


def _compute_batch_moments(batch: Batch) -> tuple[int, np.ndarray, np.ndarray]:
    # Shift by the first row so that a constant column has an exact mean and therefore zero variance.
    mean = batch.matrix[0] + (batch.matrix - batch.matrix[0]).mean(axis=0)
    centred = batch.matrix - mean
    return len(centred), mean, centred.T @ centred


def _merge_moments(left: tuple, right: tuple) -> tuple[int, np.ndarray, np.ndarray]:
    count = left[0] + right[0]
    delta = right[1] - left[1]
    scatter = left[2] + right[2] + np.outer(delta, delta) * (left[0] * right[0] / count)
    return count, left[1] + delta * (right[0] / count), scatter
