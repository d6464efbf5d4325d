"""Self-organizing maps (SOMs) trained with the batch algorithm.

The classic online rule updates the map after every row and cannot be parallelised. In the batch algorithm each epoch
is one pass that sums the rows per best matching unit (BMU), their nearest node; the nodes then move towards the
neighbourhood-weighted means. Every epoch uses all rows, and any number of maps can share the pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.clustering.pca import PrincipalAxes, fit_principal_axes
from aislewise.operators.vectors.distances import (
    COARSE_ROUNDING_TOLERANCE,
    nearest_centre_column,
    nearest_centres,
    iter_tiles,
)
from aislewise.operators.vectors.points import Batch, PointSet
from aislewise.operators.vectors.shells import ShellIndex

NEIGHBOURHOODS = ("gaussian", "mexican_hat")

# Larger batches give narrower shells, so each row is compared with fewer candidate nodes.
_BATCH_ROWS = 100_000

# Tiles of this many scores fit in the CPU cache.
_TILE_CELLS = 40_000
_MIN_SCORE = 1e-30


class MapSettings(NamedTuple):
    """A map's grid shape and its initial neighbourhood width and learning rate, which both decay during training."""

    rows: int
    cols: int
    sigma: float
    learning_rate: float = 1.0
    neighbourhood: str = "gaussian"


class MapErrors(NamedTuple):
    """The mean distance from rows to their BMU, and the fraction of rows whose two nearest nodes are not adjacent."""

    quantization: float | None
    topographic: float | None


@dataclass(frozen=True)
class SelfOrganizingMap:
    """A grid of nodes. ``weights`` is in row-major order, indexed by the node number ``row * cols + col``."""

    features: tuple[str, ...]
    settings: MapSettings
    weights: np.ndarray

    def place(self, df: DataFrame) -> DataFrame:
        """Add each row's nearest ``node_no`` and the ``distance`` to it; both are null if any feature is null."""
        assigned_df = df.withColumn(
            "_nearest", nearest_centre_column(self.features, self.weights)
        )
        return assigned_df.select(
            *df.columns, F.col("_nearest.label").alias("node_no"), "_nearest.distance"
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per node with its ``weights`` and U-matrix ``u_value``, which is high at cluster boundaries."""
        rows = [
            (node_no, *divmod(node_no, self.settings.cols), weights, u_value)
            for node_no, (weights, u_value) in enumerate(
                zip(self.weights, self._u_values())
            )
        ]
        schema = "node_no int, node_row int, node_col int, weights array<double>, u_value double"
        return create_local_df(spark, rows, schema)

    def hit_map(self, assigned_df: DataFrame) -> DataFrame:
        """Return all :meth:`nodes`, including empty ones, with ``hits`` and ``mean_error`` from ``assigned_df``."""
        hits_df = assigned_df.groupBy("node_no").agg(
            F.count("*").alias("hits"), F.avg("distance").alias("mean_error")
        )
        return (
            self.nodes(assigned_df.sparkSession)
            .join(F.broadcast(hits_df), "node_no", "left")
            .fillna({"hits": 0})
        )

    def component_planes(self, spark: SparkSession) -> DataFrame:
        """Return the ``weight`` of every ``feature`` at every node."""
        weight_by_feature = F.map_from_arrays(F.lit(list(self.features)), "weights")
        return self.nodes(spark).select(
            "node_row",
            "node_col",
            F.explode(weight_by_feature).alias("feature", "weight"),
        )

    def _u_values(self) -> np.ndarray:
        """Return each node's total distance to its neighbours (up to eight), normalised by the maximum total."""
        rows, cols = self.settings[:2]
        grid = self.weights.reshape(rows, cols, -1)
        padded = np.pad(grid, ((1, 1), (1, 1), (0, 0)), constant_values=np.nan)
        shifted = [
            padded[i : i + rows, j : j + cols] for i in range(3) for j in range(3)
        ]
        sums = np.nansum(np.linalg.norm(shifted - grid, axis=-1), axis=0).ravel()
        return sums / (sums.max() or 1.0)


def train_maps(
    points: PointSet, settings: Sequence[MapSettings], epochs: int, seed: int
) -> list[SelfOrganizingMap]:
    """Train and return one map for each entry in ``settings``."""
    for maps in training_history(points, settings, epochs, seed):
        trained_maps = maps
    return trained_maps


def training_history(
    points: PointSet, settings: Sequence[MapSettings], epochs: int, seed: int
) -> Iterator[list[SelfOrganizingMap]]:
    """Yield the untrained maps and then the maps after each epoch."""
    unknown = {config.neighbourhood for config in settings} - set(NEIGHBOURHOODS)
    if unknown:
        raise ValueError(
            f"Unknown neighbourhood {sorted(unknown)}; choose from {NEIGHBOURHOODS}."
        )
    pca = fit_principal_axes(points)
    maps = [
        SelfOrganizingMap(points.features, config, _init_pca_weights(pca, config, seed))
        for config in settings
    ]
    yield maps
    for epoch in range(epochs if points.count else 0):
        sums = _sum_per_node(points, [som.weights for som in maps], pca.mean)
        maps = [
            _apply_batch_update(som, node_sums, epoch / max(epochs - 1, 1))
            for som, node_sums in zip(maps, sums)
        ]
        yield maps


def compute_map_errors(
    points: PointSet, maps: Sequence[SelfOrganizingMap]
) -> list[MapErrors]:
    """Compute the errors of all ``maps`` in a single pass over all rows. Diagonal nodes count as adjacent."""
    if not points.count:
        return [MapErrors(None, None) for _ in maps]
    grids = [(som.weights, som.settings.cols) for som in maps]

    def sum_errors(batch: Batch) -> np.ndarray:
        shells = ShellIndex(batch.matrix, sum(len(weights) for weights, _ in grids))
        totals = []
        origin = np.median(batch.matrix, axis=0)
        distances = np.empty(len(batch.ids))
        queries_by_shell = [
            _build_query_matrix(batch.matrix[rows], origin) for rows in shells.members
        ]
        squared_norms = ((batch.matrix - origin) ** 2).sum(axis=1)
        for weights, cols in grids:
            nearest = np.empty((len(squared_norms), 2), np.int32)
            scores = np.empty((3, len(squared_norms)), np.float32)
            scoring_matrix = _build_scoring_matrix(weights, origin)
            for rows, shell_queries, candidates in zip(
                shells.members, queries_by_shell, shells.contenders(weights, origin, 2)
            ):
                indices, scores[:, rows] = _find_three_nearest_nodes(
                    shell_queries, scoring_matrix.take(candidates, axis=1)
                )
                nearest[rows] = candidates[indices[:2].T]
            # Recompute rows whose nearest nodes cannot be ranked reliably in single precision.
            tolerance = (
                COARSE_ROUNDING_TOLERANCE * (squared_norms + np.abs(scores[1]))
                + _MIN_SCORE
            )
            ambiguous_rows = np.flatnonzero(
                ~(np.diff(scores, axis=0) > tolerance).all(axis=0)
            )
            nearest[ambiguous_rows] = nearest_centres(
                batch.matrix[ambiguous_rows], weights, 2
            )
            for rows in iter_tiles(len(squared_norms), 8 * len(origin)):
                residuals = batch.matrix[rows] - weights.take(nearest[rows, 0], axis=0)
                distances[rows] = np.sqrt(np.einsum("ij,ij->i", residuals, residuals))
            grid_distances = np.abs(np.diff(np.divmod(nearest, cols))).max(axis=0)
            totals.append((distances.sum(), (grid_distances > 1).sum()))
        return np.array(totals)

    totals = points.in_batches_of(_BATCH_ROWS).aggregate(sum_errors)
    return [MapErrors(*errors) for errors in (totals / points.count).tolist()]


def _init_pca_weights(
    pca: PrincipalAxes, settings: MapSettings, seed: int
) -> np.ndarray:
    """Initialise weights as an ordered grid on the first two principal axes, with slight noise to break symmetry."""
    row_coords, col_coords = np.meshgrid(
        *(np.linspace(-2.0, 2.0, size) for size in settings[:2]), indexing="ij"
    )
    coords = np.random.default_rng(seed).normal(
        0.0, 0.02, (row_coords.size, len(pca.mean))
    )
    coords[:, :2] += np.column_stack([row_coords.ravel(), col_coords.ravel()])[
        :, : len(pca.mean)
    ]
    return pca.mean + (coords * np.sqrt(pca.variances)) @ pca.axes


def _sum_per_node(
    points: PointSet, grids: Sequence[np.ndarray], origin: np.ndarray
) -> list[np.ndarray]:
    """For each map and node, return the count of the rows assigned to it, followed by their feature sums.

    After centring on ``origin``, single precision is enough to find the BMU. The sums use double precision.
    Identical maps, such as untrained maps of the same shape, are deduplicated and computed once.
    """
    grids_by_key = {weights.tobytes(): weights for weights in grids}
    unique_grids = list(grids_by_key.values())
    node_counts = [len(weights) for weights in unique_grids]

    def sum_by_bmu(batch: Batch) -> np.ndarray:
        queries = _build_query_matrix(batch.matrix, origin)
        sums = []
        shells = ShellIndex(batch.matrix, sum(node_counts))
        bmus = np.empty(len(queries), np.int64)
        queries_by_shell = [queries[rows] for rows in shells.members]
        columns = np.ascontiguousarray(queries.T, float)
        for weights in unique_grids:
            scoring_matrix = _build_scoring_matrix(weights, origin)
            for rows, shell_queries, candidates in zip(
                shells.members, queries_by_shell, shells.contenders(weights, origin)
            ):
                bmus[rows] = candidates[
                    _find_best_matching_units(
                        shell_queries, scoring_matrix.take(candidates, axis=1)
                    )
                ]
            sums.append(
                np.column_stack(
                    [np.bincount(bmus, column, len(weights)) for column in columns]
                )
            )
        return np.vstack(sums)

    sums = (
        points.in_batches_of(_BATCH_ROWS)
        .aggregate(sum_by_bmu, result_bytes=8 * sum(node_counts) * (len(origin) + 1))
        .copy()
    )
    sums[:, 1:] += sums[:, :1] * origin
    sums_by_key = dict(zip(grids_by_key, np.split(sums, np.cumsum(node_counts)[:-1])))
    return [sums_by_key[weights.tobytes()] for weights in grids]


def _build_query_matrix(matrix: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.hstack([np.ones((len(matrix), 1)), matrix - origin], dtype=np.float32)


def _build_scoring_matrix(weights: np.ndarray, origin: np.ndarray) -> np.ndarray:
    """Build one column per node, whose dot product with a query is ``|row - node|^2 - |row - origin|^2``."""
    centred = weights - origin
    return np.ascontiguousarray(
        np.vstack([(centred**2).sum(axis=1), -2 * centred.T]), np.float32
    )


def _find_three_nearest_nodes(
    queries: np.ndarray, scoring_matrix: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each query's three lowest dot products with ``scoring_matrix``."""
    indices = np.empty((3, len(queries)), np.int64)
    scores = np.empty((3, len(queries)), np.float32)
    for rows in iter_tiles(len(queries), scoring_matrix.shape[1]):
        tile = queries[rows] @ scoring_matrix
        row_offsets = np.arange(0, tile.size, tile.shape[1])
        for rank in range(3):
            flat_indices = row_offsets + tile.argmin(axis=1, out=indices[rank, rows])
            scores[rank, rows] = tile.take(flat_indices)
            tile.put(flat_indices, np.inf)
    return indices, scores


def _find_best_matching_units(
    queries: np.ndarray, scoring_matrix: np.ndarray
) -> np.ndarray:
    """Return the column index of each query's lowest dot product with ``scoring_matrix``."""
    bmus = np.empty(len(queries), np.int64)
    tile_rows = max(32, _TILE_CELLS // scoring_matrix.shape[1])
    for start in range(0, len(queries), tile_rows):
        (queries[start : start + tile_rows] @ scoring_matrix).argmin(
            axis=1, out=bmus[start : start + tile_rows]
        )
    return bmus


def _apply_batch_update(
    som: SelfOrganizingMap, sums: np.ndarray, progress: float
) -> SelfOrganizingMap:
    """Apply one batch update. Over training, sigma decays to 1/3 of its initial value and the learning rate to 2/3."""
    rows, cols, sigma, _, neighbourhood = som.settings
    kernel = _build_neighbourhood_kernel(
        neighbourhood, sigma / (1 + 2 * progress), rows, cols
    )
    grid = sums.reshape(rows, cols, -1)
    weighted_sums = _apply_neighbourhood_kernel(grid, kernel)
    weighted_residuals = weighted_sums[:, 1:] - weighted_sums[:, :1] * som.weights
    # The epsilon prevents large updates from a near-zero denominator at nodes with no nearby rows.
    step = weighted_residuals / (
        _apply_neighbourhood_kernel(grid[..., :1], np.abs(kernel)) + 1e-3
    )
    return replace(
        som,
        weights=som.weights + som.settings.learning_rate / (1 + progress / 2) * step,
    )


def _build_neighbourhood_kernel(
    neighbourhood: str, sigma: float, rows: int, cols: int
) -> np.ndarray:
    """Build the neighbourhood weights for pairs of nodes, indexed by their row offset and their two columns.

    The Mexican hat is negative in its outer ring, which repels those nodes. The kernel is truncated at ``10 * sigma``.
    """
    row_offsets = np.arange(min(rows, math.ceil(10 * sigma)))[:, None, None]
    scaled_sq_dists = (
        row_offsets**2 + np.subtract.outer(np.arange(cols), np.arange(cols)) ** 2
    ) / sigma**2
    gaussian = np.exp(
        -scaled_sq_dists / 2,
        out=np.zeros(scaled_sq_dists.shape),
        where=scaled_sq_dists < 100,
    )
    return gaussian if neighbourhood == "gaussian" else gaussian * (1 - scaled_sq_dists)


def _apply_neighbourhood_kernel(grid: np.ndarray, kernel: np.ndarray) -> np.ndarray:
    """For each node, return the sum of all nodes' values weighted by ``kernel``."""
    weighted_sums = kernel[0] @ grid
    for row_offset in range(1, len(kernel)):
        contribution = kernel[row_offset] @ grid
        weighted_sums[row_offset:] += contribution[:-row_offset]
        weighted_sums[:-row_offset] += contribution[row_offset:]
    return weighted_sums.reshape(-1, grid.shape[2])
