"""Mean shift clustering, which groups rows around density peaks without a preset number of clusters."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.clustering.partition import Partition, assign_partitions
from aislewise.operators.columns import union_all
from aislewise.operators.neighbours.block import NO_LEAF, Block, find_leaves_in_radius
from aislewise.operators.neighbours.index import RegionIndex
from aislewise.operators.vectors.distances import (
    nearest_centre_column,
    iter_euclidean_distances,
    iter_radius_masks,
)
from aislewise.operators.vectors.points import (
    Batch,
    PointSet,
    matrix_to_vectors,
    vectors_to_matrix,
)

MAX_SHIFT_ITERATIONS = 300
SEEDS_PER_PASS = 50_000

_CONVERGENCE_TOLERANCE = 0.001
_ANCHORS_PER_PASS = 4096
_PILOT_SAMPLE_SIZE = 2048
_DISTANCE_BINS = 256


class NoModesError(ValueError):
    """Raised when no seed has a row within the bandwidth, as with a small bandwidth on high-dimensional data."""


def mean_shift(points: PointSet, bandwidth: float) -> Partition:
    """Cluster rows around density peaks, densest first, with no two peaks within ``bandwidth`` of each other.

    One seed starts in each occupied grid cell and is repeatedly shifted to the mean of the rows within ``bandwidth``.
    Seeds are held in a DataFrame, routed only to regions within that radius, and deduplicated when they coincide. Once
    at most ``SEEDS_PER_PASS`` remain, it is cheaper to broadcast them to all tasks. Both paths give the same result.
    """
    if not points.count:
        return Partition.empty(points.features)
    if bandwidth < 0:
        raise ValueError("The bandwidth cannot be negative.")

    modes = _find_modes(points, bandwidth)
    if not len(modes):
        raise NoModesError(
            f"No seed has a row within {bandwidth}; the bandwidth must be larger."
        )
    return assign_partitions(points, [modes])[0]


def neighbour_count(rows: int, quantile: float) -> int:
    """Return the neighbour rank corresponding to ``quantile``, counting the row itself as rank 1."""
    return max(1, math.floor(round(quantile * rows, 6)))


def estimate_bandwidths(
    points: PointSet,
    quantiles: Sequence[float],
    seed: int,
    tolerance: float = 0.05,
    anchors: int = 512,
) -> list[float | None]:
    """For each quantile, estimate the mean distance from a row to its :func:`neighbour_count`-th nearest neighbour.

    That distance differs from the row's distance to the median point by at most the median's own neighbour distance.
    The distance to the median is therefore averaged over all rows, and only the bounded difference is estimated from
    a sample of ``anchors`` rows, which makes the estimate robust to outliers. The sample grows until three standard
    errors are within the relative ``tolerance`` of each estimate, or it includes every row.
    """
    if not points.count:
        return [None for _ in quantiles]
    pilot_sample = points.sample(_PILOT_SAMPLE_SIZE, seed + 1).matrix
    median = np.median(pilot_sample, axis=0)
    mean_distance_to_median = (
        points.aggregate(
            lambda batch: np.linalg.norm(batch.matrix - median, axis=1).sum()
        )
        / points.count
    )
    while True:
        sample = points.sample(anchors, seed).matrix
        chunks = (
            sample[start : start + _ANCHORS_PER_PASS]
            for start in range(0, len(sample), _ANCHORS_PER_PASS)
        )
        distances = np.hstack(
            [
                _estimate_distance_quantiles(points, chunk, pilot_sample, quantiles)
                for chunk in chunks
            ]
        )
        differences = distances - np.linalg.norm(sample - median, axis=1)
        estimates = np.maximum(
            differences.mean(axis=1) + mean_distance_to_median, 0.0
        ) * distances.any(axis=1)
        errors = (
            3
            * differences.std(axis=1)
            * math.sqrt(1 / len(sample) - 1 / points.count)
            * distances.any(axis=1)
        )
        if (errors <= tolerance * estimates).all():
            return estimates.tolist()
        anchors *= 4


def _estimate_distance_quantiles(
    points: PointSet,
    anchors: np.ndarray,
    pilot_sample: np.ndarray,
    quantiles: Sequence[float],
) -> np.ndarray:
    """Estimate quantiles of each anchor's distances to all rows, using histogram bins sized from ``pilot_sample``."""
    upper_quantile = min(1.0, max(quantiles) + 3 / math.sqrt(len(pilot_sample)))
    upper_bounds = [
        np.quantile(tile, upper_quantile, axis=1)
        for _, tile in iter_euclidean_distances(anchors, pilot_sample)
    ]
    bin_widths = np.maximum(np.concatenate(upper_bounds), 1e-12) / _DISTANCE_BINS
    num_bins = _DISTANCE_BINS + 2

    def compute_partial_histograms(batch: Batch) -> np.ndarray:
        counts = np.zeros((len(anchors), num_bins))
        for rows, distances in iter_euclidean_distances(anchors, batch.matrix):
            bin_indices = np.minimum(
                np.ceil(distances / bin_widths[rows, None]), num_bins - 1
            ).astype(np.int64)
            bin_indices += np.arange(len(bin_indices))[:, None] * num_bins
            counts[rows] = np.bincount(
                bin_indices.ravel(), minlength=len(bin_indices) * num_bins
            ).reshape(-1, num_bins)
        return counts

    cumulative_counts = points.aggregate(
        compute_partial_histograms, result_bytes=8 * num_bins * len(anchors)
    ).cumsum(axis=1)
    ranks = [neighbour_count(points.count, quantile) for quantile in quantiles]
    return np.array(
        [
            np.maximum((cumulative_counts < rank).sum(axis=1) - 0.5, 0.0) * bin_widths
            for rank in ranks
        ]
    )


def _find_modes(points: PointSet, bandwidth: float) -> np.ndarray:
    def compute_grid_seeds(batch: Batch) -> np.ndarray:
        cells = (
            np.rint(batch.matrix / bandwidth) * bandwidth if bandwidth else batch.matrix
        )
        return np.unique(cells + 0.0, axis=0)

    seeds_df = materialize(points.vectors(compute_grid_seeds).distinct())
    iteration = 0
    peaks = []
    index = _build_weighted_index(points) if seeds_df.count() > SEEDS_PER_PASS else None
    while index and seeds_df.count() > SEEDS_PER_PASS:
        shifted_df = _shift_seeds_by_region(index, seeds_df, bandwidth)
        iteration = iteration + 1
        is_active = (F.col("step") > _CONVERGENCE_TOLERANCE * bandwidth) & F.lit(
            iteration < MAX_SHIFT_ITERATIONS
        )
        peaks.append(shifted_df.filter(~is_active).drop("step"))
        seeds_df = materialize(shifted_df.filter(is_active).select("vector").distinct())
    peaks = union_all(
        [
            *peaks,
            _shift_until_converged(
                points, seeds_df, bandwidth, MAX_SHIFT_ITERATIONS - iteration
            ),
        ]
    )
    return _suppress_nearby_peaks(peaks, len(points.features), bandwidth)


def _suppress_nearby_peaks(
    peaks_df: DataFrame, width: int, bandwidth: float
) -> np.ndarray:
    """Apply non-maximum suppression, dropping peaks within ``bandwidth`` of a stronger retained peak.

    Peaks are collected in bounded batches, and Spark filters out suppressed peaks between batches.
    """
    modes = np.empty((0, width))
    axis_columns = _axis_columns(width)
    while True:
        top_peaks = (
            peaks_df.orderBy(F.desc("strength"), F.desc("vector"))
            .limit(SEEDS_PER_PASS)
            .toArrow()
        )
        for peak in vectors_to_matrix(top_peaks["vector"], width):
            if (np.linalg.norm(modes - peak, axis=1) > bandwidth).all():
                modes = np.vstack([modes, peak])
        if len(top_peaks) < SEEDS_PER_PASS:
            return modes
        is_outside_bandwidth = (
            nearest_centre_column(list(axis_columns), modes)["distance"] > bandwidth
        )
        peaks_df = materialize(
            peaks_df.withColumns(axis_columns)
            .filter(is_outside_bandwidth)
            .select(*peaks_df.columns)
        )


def _axis_columns(width: int) -> dict[str, Column]:
    return {f"axis_{i}": F.col("vector")[i] for i in range(width)}


def _build_weighted_index(points: PointSet) -> RegionIndex:
    """Build a region index over the distinct vectors, with each vector's row count as its ``weight``."""
    counts_df = (
        points.vectors(lambda batch: batch.matrix)
        .groupBy("vector")
        .agg(F.count("*").alias("weight"))
    )
    weighted_df = materialize(
        counts_df.withColumn("id", F.monotonically_increasing_id())
    )
    axis_columns = _axis_columns(len(points.features))
    index = RegionIndex.build(
        weighted_df.withColumns(axis_columns), "id", list(axis_columns), copies=1
    )
    return replace(
        index, members=materialize(index.members.join(weighted_df.drop("vector"), "id"))
    )


def _shift_seeds_by_region(
    index: RegionIndex, seeds_df: DataFrame, bandwidth: float
) -> DataFrame:
    """Shift each seed once using nearby regions, returning its new ``vector``, ``strength`` and ``step`` length."""
    extents, width = index.extents, len(index.spread)

    @F.arrow_udf("array<long>")
    def find_leaves(vectors: pa.Array) -> pa.Array:
        return find_leaves_in_radius(
            extents, vectors_to_matrix(vectors, width), np.full(len(vectors), bandwidth)
        )

    def compute_partial_sums(block: Block, queries: pa.Table) -> dict[str, pa.Array]:
        row_stats = (
            np.column_stack([np.ones(len(block.ids)), block.vectors])
            * block.rows["weight"].to_numpy()[:, None]
        )
        sums = [
            mask @ row_stats
            for _, mask in iter_radius_masks(
                block.vectors_of(queries), block.vectors, bandwidth
            )
        ]
        return {"vector": queries["vector"], "sums": matrix_to_vectors(np.vstack(sums))}

    routed_df = seeds_df.withColumns(
        {
            "id": F.xxhash64("vector"),
            "region": F.lit(NO_LEAF),
            "leaves": find_leaves("vector"),
        }
    )
    partial_sums_df = index.visit(
        index.onward(materialize(routed_df)),
        compute_partial_sums,
        "vector array<double>, sums array<double>",
    )
    strength, *totals = (F.sum(F.col("sums")[i]) for i in range(width + 1))
    means = [F.try_divide(total, strength) for total in totals]
    step = F.sqrt(
        sum(
            (mean - previous) ** 2
            for mean, previous in zip(means, _axis_columns(width).values())
        )
    )
    shifted_df = (
        partial_sums_df.groupBy("vector")
        .agg(strength, F.array(*means), step)
        .toDF("before", "strength", "vector", "step")
    )
    return materialize(shifted_df.filter(F.col("strength") > 0).drop("before"))


def _shift_until_converged(
    points: PointSet, seeds_df: DataFrame, bandwidth: float, max_iterations: int
) -> DataFrame:
    """Collect a small set of seeds and shift them until they converge or reach ``max_iterations``.

    Return each seed's final ``vector`` and ``strength``, dropping seeds with no rows within ``bandwidth``.
    """
    positions = vectors_to_matrix(
        seeds_df.toArrow()["vector"], len(points.features)
    ).copy()
    strength = np.zeros(len(positions))
    active = np.arange(len(positions))
    for _ in range(max_iterations):
        if not len(active):
            break
        unique_positions, inverse_indices = np.unique(
            positions[active], axis=0, return_inverse=True
        )
        sums = _sum_within_bandwidth(points, unique_positions, bandwidth)[
            inverse_indices
        ]
        strength[active] = sums[:, 0]
        active = active[sums[:, 0] > 0]
        sums = sums[sums[:, 0] > 0]
        means = sums[:, 1:] / sums[:, :1]
        steps = np.linalg.norm(means - positions[active], axis=1)
        positions[active] = means
        active = active[
            steps
            > np.maximum(
                _CONVERGENCE_TOLERANCE * bandwidth, 1e-12 * np.abs(means).max(axis=1)
            )
        ]
    peaks = pa.table({"strength": strength, "vector": matrix_to_vectors(positions)})
    return materialize(
        points.spark.createDataFrame(peaks).filter(F.col("strength") > 0).coalesce(1)
    )


def _sum_within_bandwidth(
    points: PointSet, positions: np.ndarray, bandwidth: float
) -> np.ndarray:
    """For each position, return the number of rows within ``bandwidth`` followed by their feature sums."""

    def compute_partial_sums(batch: Batch) -> np.ndarray:
        row_stats = np.column_stack([np.ones(len(batch.matrix)), batch.matrix])
        return np.vstack(
            [
                mask @ row_stats
                for _, mask in iter_radius_masks(positions, batch.matrix, bandwidth)
            ]
        )

    return points.aggregate(compute_partial_sums, result_bytes=positions.nbytes)
