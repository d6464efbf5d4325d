"""Agglomerative clustering of a full table using its micro-clusters.

Merging individual rows requires all pairwise distances. Merging about a thousand micro-clusters that summarise the
rows needs no extra pass over the data, and Ward's criterion can be computed exactly from their sizes and means.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import create_local_df
from aislewise.operators.clustering.partition import Partition

LINKAGES = ("ward", "complete", "average", "single")


@dataclass(frozen=True)
class Hierarchy:
    """A bottom-up merge tree over ``leaves``. Merge ``i`` creates node ``len(leaves) + i``."""

    leaves: Partition
    children: list[tuple[int, int]]
    heights: list[float]

    def groups(self, num_clusters: int) -> np.ndarray:
        """Return each leaf's zero-based cluster label when the tree is cut into ``num_clusters`` clusters."""
        return cut_tree(len(self.leaves), self.children, num_clusters)

    def cut(self, num_clusters: int) -> Partition:
        """Cut the tree into ``num_clusters`` clusters. Cuts of the same hierarchy are nested."""
        return self.leaves.merged(self.groups(num_clusters))

    def merge_table(self, spark: SparkSession) -> DataFrame:
        """Return the dendrogram as a DataFrame of leaves followed by merges, each with its size and centroid."""
        sizes = list(self.leaves.sizes)
        means = list(self.leaves.means)
        rows = [
            (node, None, None, sizes[node], None, means[node])
            for node in range(len(sizes))
        ]
        for (left, right), height in zip(self.children, self.heights):
            sizes.append(sizes[left] + sizes[right])
            means.append(
                (sizes[left] * means[left] + sizes[right] * means[right]) / sizes[-1]
            )
            rows.append((len(rows), left, right, sizes[-1], height, means[-1]))
        schema = "node_no int, left_child int, right_child int, customers long, height double, centroid array<double>"
        return create_local_df(spark, rows, schema)


def build_hierarchy(
    leaves: Partition, linkage: str = "ward", weighted: bool = True
) -> Hierarchy:
    """Merge the clusters in ``leaves`` based on the distances between their means.

    ``ward`` and ``average`` weight each leaf by its row count. If ``weighted`` is false, each counts as one point.
    """
    if linkage not in LINKAGES:
        raise ValueError(f"Unknown linkage {linkage!r}; choose from {LINKAGES}.")
    num_leaves = len(leaves)
    if num_leaves < 2:
        return Hierarchy(leaves, [], [])

    sizes = np.maximum(leaves.sizes, 1.0) if weighted else np.ones(num_leaves)
    distances = np.array(
        [np.linalg.norm(leaves.means - mean, axis=1) for mean in leaves.means]
    )
    if linkage == "ward":
        distances *= np.sqrt(2 * np.outer(sizes, sizes) / np.add.outer(sizes, sizes))
    return Hierarchy(leaves, *compute_merges(distances, sizes, linkage))


def compute_merges(
    distances: np.ndarray, sizes: np.ndarray, linkage: str
) -> tuple[list[tuple[int, int]], list[float]]:
    """Compute the children and height of each merge from the clusters' pairwise ``distances`` and ``sizes``."""
    num_leaves = len(sizes)
    distances = distances.copy()
    sizes = sizes.astype(float)
    np.fill_diagonal(distances, np.inf)
    active = np.arange(num_leaves)
    nodes = list(range(num_leaves))
    nearest = distances.argmin(axis=1)
    children, heights = [], []
    while len(active) > 1:
        target = active[distances[active, nearest[active]].argmin()]
        source = nearest[target]
        children.append(
            (min(nodes[target], nodes[source]), max(nodes[target], nodes[source]))
        )
        heights.append(max([float(distances[target, source]), *heights[-1:]]))

        merged_distances = _compute_merged_distances(
            linkage, distances, sizes, target, source
        )
        merged_distances[[target, source]] = np.inf
        distances[target], distances[:, target], distances[:, source] = (
            merged_distances,
            merged_distances,
            np.inf,
        )
        sizes[target] += sizes[source]
        nodes[target], active = num_leaves + len(children) - 1, active[active != source]
        stale = active[(nearest[active] == target) | (nearest[active] == source)]
        nearest[stale] = distances[stale].argmin(axis=1)
    return children, heights


def cut_tree(
    leaves: int, children: list[tuple[int, int]], num_clusters: int
) -> np.ndarray:
    """Apply merges until ``num_clusters`` clusters remain and return each leaf's zero-based cluster label."""
    roots = np.arange(leaves + max(leaves - num_clusters, 0))
    for node in reversed(range(leaves, len(roots))):
        roots[list(children[node - leaves])] = roots[node]
    return np.unique(roots[:leaves], return_inverse=True)[1]


def _compute_merged_distances(
    linkage: str, distances: np.ndarray, sizes: np.ndarray, a: int, b: int
) -> np.ndarray:
    """Compute distances from the union of ``a`` and ``b`` to all clusters using the Lance-Williams formulas."""
    if linkage == "single":
        return np.minimum(distances[a], distances[b])
    if linkage == "complete":
        return np.maximum(distances[a], distances[b])
    if linkage == "average":
        return (sizes[a] * distances[a] + sizes[b] * distances[b]) / (
            sizes[a] + sizes[b]
        )
    squared = (
        (sizes + sizes[a]) * distances[a] ** 2
        + (sizes + sizes[b]) * distances[b] ** 2
        - sizes * distances[a, b] ** 2
    )
    return np.sqrt(np.maximum(squared, 0.0) / (sizes + sizes[a] + sizes[b]))
