"""Select a feature scaling method by the silhouette score of the resulting k-means clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from aislewise.execution import run_in_parallel
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.partition import Partition
from aislewise.operators.clustering.silhouette import score_partitions
from aislewise.operators.scaling import METHODS, Scaler, fit_scalers
from aislewise.operators.vectors.points import PointSet


class ScalerTrial(NamedTuple):
    """A fitted scaler, the clusters fitted on the scaled features, and their mean silhouette."""

    method: str
    scaler: Scaler
    partition: Partition
    silhouette: float | None


def evaluate_scalers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    clusters: int,
    seed: int,
    methods: Sequence[str] = METHODS,
) -> list[ScalerTrial]:
    """Fit and score k-means on the complete rows of ``df`` for each scaling method. Trials share the cached rows."""
    scalers = fit_scalers(df, columns, methods)

    def run_trial(points: PointSet, method: str) -> ScalerTrial:
        centre, scale = np.reshape(
            [scalers[method].parameters[name] for name in columns], (-1, 2)
        ).T
        scaled = points.rescaled(centre, scale)
        partitions = fit_kmeans(scaled, [clusters], seed)
        return ScalerTrial(
            method,
            scalers[method],
            partitions[0],
            score_partitions(scaled, partitions, seed)[0],
        )

    with PointSet.of(df, key, columns) as points:
        return run_in_parallel(
            df.sparkSession, [partial(run_trial, points, method) for method in scalers]
        )


def select_best_trial(trials: Sequence[ScalerTrial]) -> ScalerTrial:
    """Return the trial with the highest silhouette, preferring the earliest on ties."""
    return max(
        trials,
        key=lambda trial: -math.inf if trial.silhouette is None else trial.silhouette,
    )
