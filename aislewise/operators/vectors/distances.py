"""Euclidean distances between the rows of two matrices within a single task.

Distances are first approximated with a matrix product, which is fast but loses some precision. Where rounding
error could change a result (a tie, a point on the radius boundary), the pair's distance is recomputed directly.

NaN marks a missing value. The squared distance is then computed over the columns present in both rows and scaled
up to the total column count; rows with no columns in common have infinite distance.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.numeric import as_vector
from aislewise.operators.vectors.points import vectors_to_matrix

# Conservative bounds on the relative rounding error of an approximate distance, in double and single precision.
ROUNDING_TOLERANCE = 1e-13
COARSE_ROUNDING_TOLERANCE = 5e-5

# Range of squared distances that single precision can safely represent.
_COARSE_RANGE = (1e-30, 1e30)

# Tiles of this many distances fit in the CPU cache.
_TILE_CELLS = 1 << 17
_MIN_TILE_ROWS = 32


def iter_approx_squared_distances(
    queries: np.ndarray, targets: np.ndarray, coarse: bool = False
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield ``(rows, squared, abs_tol)``: a query slice, its squared distances to all targets and per-query tolerances.

    The error of each value is at most ``abs_tol + ROUNDING_TOLERANCE * squared``. ``coarse`` mode is twice as fast
    and uses ``COARSE_ROUNDING_TOLERANCE`` instead. The buffer is reused, so each tile overwrites the previous one.
    """
    origin = middle(targets)
    query = _CentredRows.of(queries, origin)
    target = _CentredRows.of(targets, origin)
    fits_float32 = query.norms.max(initial=target.norms.max()) < _COARSE_RANGE[1]
    precision = np.float32 if coarse and fits_float32 else np.float64
    abs_tol = (
        COARSE_ROUNDING_TOLERANCE * query.norms[:, 0] + _COARSE_RANGE[0]
        if coarse
        else ROUNDING_TOLERANCE * query.norms[:, 0]
    )

    is_complete = query.known.all() and target.known.all()
    uniform_missing = (target.known == target.known[0]).all()
    build_factors = (
        _complete_factors
        if is_complete
        else _uniform_missing_factors if uniform_missing else _mixed_missing_factors
    )
    left, right = (
        np.hstack(parts, dtype=precision) for parts in build_factors(query, target)
    )
    right = np.ascontiguousarray(right.T)
    abs_tol = abs_tol if is_complete else abs_tol * len(origin)
    tile = None
    target_mask = None if uniform_missing else target.known.T.astype(precision)
    for rows in iter_tiles(len(queries), len(targets)):
        with np.errstate(invalid="ignore"):
            tile = np.matmul(
                left[rows], right, out=None if tile is None else tile[: len(left[rows])]
            )
            if not uniform_missing:
                tile /= query.known[rows] @ target_mask
                np.fmin(tile, np.inf, out=tile)
        yield rows, tile, abs_tol[rows]


def iter_tiles(num_queries: int, num_targets: int) -> Iterator[slice]:
    """Split the query rows into slices whose distances to all targets form one cache-sized tile."""
    step = max(_MIN_TILE_ROWS, _TILE_CELLS // num_targets)
    return (slice(start, start + step) for start in range(0, num_queries, step))


def iter_euclidean_distances(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(rows, distances)`` for each tile. Identical rows have a distance of exactly 0."""
    for rows, squared, abs_tol in iter_approx_squared_distances(queries, targets):
        if not squared.min() > abs_tol.max():
            np.copyto(squared, 0.0, where=squared <= abs_tol[:, None])
        yield rows, np.sqrt(squared, out=squared)


def paired_distances(
    left: np.ndarray, right: np.ndarray, scale: np.ndarray | float = 1.0
) -> np.ndarray:
    """Compute the distance between ``left[i]`` and ``right[i]`` directly, dividing each column by its ``scale``."""
    squared_diffs = ((left - right) / scale) ** 2
    num_missing = np.isnan(squared_diffs).sum(axis=1)
    if not num_missing.any():
        return np.sqrt(squared_diffs.sum(axis=1))
    total = np.nansum(squared_diffs, axis=1)
    width = squared_diffs.shape[1]
    scaled = np.divide(
        total * width,
        width - num_missing,
        out=np.full(len(total), np.inf),
        where=num_missing < width,
    )
    return np.sqrt(np.where(num_missing, scaled, total))


def sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of a sparse mask's true entries; much faster than 2-D ``np.nonzero``."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def iter_radius_masks(
    queries: np.ndarray, targets: np.ndarray, radius: float
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(rows, mask)`` for each tile, where the mask marks targets at most ``radius`` from each query."""
    for rows, squared, abs_tol in iter_approx_squared_distances(
        queries, targets, coarse=True
    ):
        tolerance = abs_tol.max() + 2 * COARSE_ROUNDING_TOLERANCE * radius**2
        mask = squared <= float(radius**2 + tolerance)
        inner_mask = squared < float(radius**2 - tolerance)
        query_idx, target_idx = sparse_nonzero(mask != inner_mask)
        if len(query_idx):
            mask[query_idx, target_idx] = (
                paired_distances(queries[rows][query_idx], targets[target_idx])
                <= radius
            )
        yield rows, mask


def nearest_centres(matrix: np.ndarray, centres: np.ndarray, k: int = 1) -> np.ndarray:
    """Return the indices of each row's ``k`` nearest centres, nearest first, breaking ties by lowest index."""
    nearest = np.empty((len(matrix), k), np.int64)
    for rows, squared, abs_tol in iter_approx_squared_distances(matrix, centres):
        row_idx = np.arange(len(squared))
        top_idx = np.empty((len(row_idx), k + 1), np.int64)
        top_squared = np.empty((len(row_idx), k + 1))
        for rank in range(k + 1):
            top_idx[:, rank] = squared.argmin(axis=1)
            top_squared[:, rank] = squared[row_idx, top_idx[:, rank]]
            squared[row_idx, top_idx[:, rank]] = np.inf
        tolerance = 2 * (
            abs_tol[:, None] + ROUNDING_TOLERANCE * np.abs(top_squared[:, :-1])
        )
        near_ties = np.flatnonzero((np.diff(top_squared) <= tolerance).any(axis=1))
        if len(near_ties):
            exact_squared = ((matrix[rows][near_ties, None] - centres) ** 2).sum(axis=2)
            top_idx[near_ties, :k] = np.argsort(exact_squared, axis=1, kind="stable")[
                :, :k
            ]
        nearest[rows] = top_idx[:, :k]
    return nearest


def nearest_centre(
    matrix: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each row's nearest centre and the distance to it."""
    centre_idx = nearest_centres(matrix, centres)[:, 0]
    diffs = matrix - centres[centre_idx]
    return centre_idx, np.sqrt(np.einsum("ij,ij->i", diffs, diffs))


def sum_by_label(labels: np.ndarray, values: np.ndarray, num_labels: int) -> np.ndarray:
    """Return the column sums of ``values`` grouped by label."""
    width = values.shape[1]
    flat_idx = (labels[:, None] * width + np.arange(width)).ravel()
    return np.bincount(flat_idx, values.ravel(), num_labels * width).reshape(
        num_labels, width
    )


def nearest_centre_column(
    features: Sequence[str], centres: np.ndarray, labels: np.ndarray | None = None
) -> Column:
    """Return a struct column with the nearest centre's ``label`` (its index by default) and the ``distance`` to it.

    The struct is null for rows with a null feature, and for all rows if there are no centres.
    """
    centre_labels = np.arange(len(centres)) if labels is None else labels
    width = len(features)

    @F.arrow_udf("label int, distance double")
    def nearest(vectors: pa.Array) -> pa.Array:
        matrix = vectors_to_matrix(vectors, width)
        is_valid = np.isfinite(matrix).all(axis=1) & (len(centres) > 0)
        label = np.zeros(len(matrix), np.int32)
        distance = np.zeros(len(matrix))
        if is_valid.any():
            centre_idx, distance[is_valid] = nearest_centre(matrix[is_valid], centres)
            label[is_valid] = centre_labels[centre_idx]
        return pa.StructArray.from_arrays(
            [label, distance], ["label", "distance"], mask=pa.array(~is_valid)
        )

    return nearest(as_vector(features))


class _CentredRows(NamedTuple):
    """Rows centred on an origin: ``values`` (0 where missing), the non-missing mask ``known`` and squared ``norms``."""

    values: np.ndarray
    known: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, matrix: np.ndarray, origin: np.ndarray) -> _CentredRows:
        values = matrix - origin
        missing = np.isnan(values)
        values[missing] = 0.0
        return cls(values, ~missing, np.einsum("ij,ij->i", values, values)[:, None])


def _complete_factors(query: _CentredRows, target: _CentredRows) -> tuple[list, list]:
    """Return the column blocks of two matrices whose product is the squared distance ``-2 q.t + t.t + q.q``."""
    left = [query.values, np.ones_like(query.norms), query.norms]
    return left, [-2 * target.values, target.norms, np.ones_like(target.norms)]


def _uniform_missing_factors(
    query: _CentredRows, target: _CentredRows
) -> tuple[list, list]:
    """Return distance factors over shared columns, scaled to full width, when all targets lack the same columns."""
    num_shared = query.known.sum(axis=1, keepdims=True)
    scale = query.known.shape[1] / np.maximum(num_shared, 1)
    left = [
        query.values * scale,
        query.known * scale,
        np.where(num_shared, query.norms * scale, np.inf),
    ]
    return left, [-2 * target.values, target.values**2, np.ones_like(target.norms)]


def _mixed_missing_factors(
    query: _CentredRows, target: _CentredRows
) -> tuple[list, list]:
    """Return distance factors for any NaN pattern. The product must be divided by each pair's shared column count."""
    left = [
        part * query.known.shape[1]
        for part in (query.values, query.known, query.values**2)
    ]
    return left, [-2 * target.values, target.values**2, target.known]


def middle(matrix: np.ndarray) -> np.ndarray:
    """Return an approximate median to use as the origin, reducing rounding error. All-NaN columns give NaN."""
    sample = np.sort(matrix[:: len(matrix) // 16 + 1], axis=0)
    median = sample[len(sample) // 2]
    return (
        np.where(np.isnan(median), np.fmax.reduce(matrix, axis=0), median)
        if np.isnan(median).any()
        else median
    )
