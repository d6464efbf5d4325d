"""Nearest-centre cluster assignment, and the micro-clusters that summarise a table for other clustering methods."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.vectors.distances import (
    nearest_centre,
    nearest_centre_column,
    nearest_centres,
    sum_by_label,
)
from aislewise.operators.vectors.points import Batch, PointSet

MICRO_CLUSTERS = 1024
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Partition:
    """A clustering that assigns each row to its nearest centre, with ``owners`` mapping centres to clusters.

    k-means has one centre per cluster; a hierarchy cut has many. The remaining fields hold exact statistics of each
    cluster's training rows: row count, mean, within-cluster sum of squares and minimum key.
    """

    features: tuple[str, ...]
    centres: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    means: np.ndarray
    scatter: np.ndarray
    first_ids: np.ndarray

    @classmethod
    def empty(cls, features: tuple[str, ...]) -> Partition:
        """Return the partition of an empty table."""
        empty_matrix = np.empty((0, len(features)))
        empty_ints = np.empty(0, np.int64)
        return cls(
            features,
            empty_matrix,
            empty_ints,
            empty_ints,
            empty_matrix,
            np.empty(0),
            empty_ints,
        )

    def __len__(self) -> int:
        return len(self.sizes)

    def labels(self, matrix: np.ndarray) -> np.ndarray:
        """Return the cluster label of each row in ``matrix``."""
        return self.owners[nearest_centres(matrix, self.centres)[:, 0]]

    def assign(
        self, df: DataFrame, cluster: str = "cluster_no", distance: str | None = None
    ) -> DataFrame:
        """Add a ``cluster`` column and, optionally, the ``distance`` to the centre; null if any feature is null."""
        assigned_df = df.withColumn(
            "_nearest", nearest_centre_column(self.features, self.centres, self.owners)
        )
        output_columns = {cluster: F.col("_nearest.label")} | (
            {distance: F.col("_nearest.distance")} if distance else {}
        )
        return assigned_df.withColumns(output_columns).drop("_nearest")

    def merged(self, new_labels: np.ndarray) -> Partition:
        """Return a coarser partition in which cluster ``i`` is merged into cluster ``new_labels[i]``."""
        num_clusters = new_labels.max(initial=-1) + 1
        sizes = np.bincount(new_labels, self.sizes, num_clusters).astype(np.int64)
        means = sum_by_label(
            new_labels,
            self.means * (self.sizes / np.maximum(sizes, 1)[new_labels])[:, None],
            num_clusters,
        )
        between_scatter = self.sizes * ((self.means - means[new_labels]) ** 2).sum(
            axis=1
        )
        min_ids = np.full(num_clusters, _NO_ID)
        np.minimum.at(min_ids, new_labels, self.first_ids)
        scatter = np.bincount(new_labels, self.scatter + between_scatter, num_clusters)
        return Partition(
            self.features,
            self.centres,
            new_labels[self.owners],
            sizes,
            means,
            scatter,
            min_ids,
        )

    def by_size(self) -> Partition:
        """Return the clusters renumbered from 0 by descending size, breaking ties by minimum key."""
        return self.merged(np.argsort(np.lexsort((self.first_ids, -self.sizes))))

    def around_means(self) -> Partition:
        """Return a partition that assigns new rows to the nearest cluster mean."""
        return replace(self, centres=self.means, owners=np.arange(len(self)))

    def explained_variance(self) -> float:
        """Return R squared, the ratio of the between-cluster sum of squares to the total sum of squares."""
        total = self.merged(np.zeros(len(self), np.int64)).scatter.sum()
        return float(max(0.0, 1 - self.scatter.sum() / total)) if total else 0.0

    def centroid_table(
        self, spark: SparkSession, decimals: int | None = None
    ) -> DataFrame:
        """Return one row per cluster with ``cluster_no``, ``cluster_size`` and the mean of each feature."""
        means = self.means if decimals is None else self.means.round(decimals)
        rows = [
            (cluster_no, size, *mean)
            for cluster_no, (size, mean) in enumerate(zip(self.sizes, means))
        ]
        feature_schema = ", ".join(f"`{name}` double" for name in self.features)
        return create_local_df(
            spark, rows, f"cluster_no int, cluster_size long, {feature_schema}"
        )


def assign_partitions(
    points: PointSet, centre_sets: Sequence[np.ndarray]
) -> list[Partition]:
    """Assign every row to its nearest centre in each of ``centre_sets``, in a single pass."""

    def compute_partial_stats(batch: Batch) -> list[tuple[np.ndarray, np.ndarray]]:
        results = []
        for centres in centre_sets:
            nearest = nearest_centres(batch.matrix, centres)[:, 0]
            offsets = batch.matrix - centres[nearest]
            row_stats = np.column_stack(
                [
                    np.ones(len(offsets)),
                    np.einsum("ij,ij->i", offsets, offsets),
                    offsets,
                ]
            )
            min_ids = np.full(len(centres), _NO_ID)
            np.minimum.at(min_ids, nearest, batch.ids)
            results.append((sum_by_label(nearest, row_stats, len(centres)), min_ids))
        return results

    def merge_stats(left: list, right: list) -> list:
        return [(a[0] + b[0], np.minimum(a[1], b[1])) for a, b in zip(left, right)]

    def build_partition(
        centres: np.ndarray, sums: np.ndarray, min_ids: np.ndarray
    ) -> Partition:
        sizes = sums[:, 0].astype(np.int64)
        mean_offsets = sums[:, 2:] / np.maximum(sizes, 1)[:, None]
        scatter = np.maximum(sums[:, 1] - sizes * (mean_offsets**2).sum(axis=1), 0.0)
        return Partition(
            points.features,
            centres,
            np.arange(len(centres)),
            sizes,
            centres + mean_offsets,
            scatter,
            min_ids,
        )

    return [
        build_partition(centres, *stats)
        for centres, stats in zip(
            centre_sets, points.aggregate(compute_partial_stats, merge_stats)
        )
    ]


def fit_micro_clusters(
    points: PointSet, seed: int, num_clusters: int = MICRO_CLUSTERS
) -> Partition:
    """Summarise all rows as approximately ``num_clusters`` small, non-empty clusters.

    Half of the centres are sampled uniformly and the rest in proportion to the squared distance from those, as in
    k-means||, so that small groups of outliers get their own centres.
    """
    if not points.count:
        return Partition.empty(points.features)

    uniform_centres = np.unique(points.sample(num_clusters // 2, seed).matrix, axis=0)
    distant_centres = points.sample(
        num_clusters // 2,
        seed + 1,
        lambda matrix: nearest_centre(matrix, uniform_centres)[1] ** 2,
    ).matrix
    (initial,) = assign_partitions(
        points, [np.unique(np.vstack([uniform_centres, distant_centres]), axis=0)]
    )
    (refined,) = assign_partitions(points, [initial.means])
    is_non_empty = refined.sizes > 0
    cluster_stats = (refined.sizes, refined.means, refined.scatter, refined.first_ids)
    return Partition(
        points.features,
        refined.centres[is_non_empty],
        np.arange(is_non_empty.sum()),
        *(stat[is_non_empty] for stat in cluster_stats),
    )
