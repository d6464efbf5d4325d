"""Compute the top levels of a dendrogram from row distances, using single, complete or average linkage.

Rows are partitioned into small Voronoi *cells*, each centred on a row. The cells are merged to form the dendrogram's
leaves, and the distances between leaves are then computed more precisely. If a leaf's spread is too large relative
to the height of the first merge, the cells were too coarse, and the process is repeated with a finer cover.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from aislewise.execution import create_local_df, materialize
from aislewise.operators.clustering.hierarchy import cut_tree, compute_merges
from aislewise.operators.clustering.witnesses import (
    REDUCTIONS,
    compute_linkage_distances,
    select_lowest_scoring,
)
from aislewise.operators.vectors.distances import nearest_centres
from aislewise.operators.vectors.points import Batch, PointSet

INITIAL_CELLS = 512
MAX_CELLS = 4_096
REPRESENTATIVES_PER_CELL = 8
WITNESSES_PER_LEAF = 1_024

# Maximum ratio of a leaf's spread to the height of the first merge.
SLACK_FACTOR = 1.2

_NODE_SCHEMA = "node_no int, parent_no int, left_child int, right_child int, size long, height double"


@dataclass(frozen=True)
class Dendrogram:
    """``members`` maps each row's ``id`` to its ``leaf``; ``nodes`` lists the leaves, then the merges in order."""

    members: DataFrame
    nodes: DataFrame


@dataclass(frozen=True)
class Cover:
    """Distinct rows, the ``centres``, chosen so that every row is within ``radius`` of a centre."""

    centres: np.ndarray
    radius: float

    @classmethod
    def of(cls, points: PointSet, seed: int) -> Cover:
        """Build a cover, starting from a uniform sample so that dense regions are subdivided."""
        if not points.count:
            return cls(np.empty((0, len(points.features))), 0.0)
        return cls(
            np.unique(points.sample(INITIAL_CELLS // 2, seed).matrix, axis=0), np.inf
        ).refined(points, INITIAL_CELLS)

    def cells(self, points: PointSet) -> PointSet:
        """Label each row with its nearest centre."""
        return points.labelled(
            [lambda matrix: nearest_centres(matrix, self.centres)[:, 0]]
        )

    def refined(self, points: PointSet, target_cells: int) -> Cover:
        """Add the farthest rows of the widest cells as centres until ``target_cells`` is reached or no rows remain."""

        def negative_distance(batch: Batch) -> np.ndarray:
            return -np.linalg.norm(
                batch.matrix - cover.centres[batch.labels[:, 0]], axis=1
            )

        cover = self
        while True:
            farthest = select_lowest_scoring(
                cover.cells(points), negative_distance, 1, len(cover.centres)
            )
            num_to_add = min(
                target_cells - len(cover.centres),
                target_cells // 8,
                np.count_nonzero(farthest.scores),
            )
            if num_to_add <= 0:
                return Cover(cover.centres, float(-farthest.scores.min()))
            widest = np.argsort(farthest.scores, kind="stable")[:num_to_add]
            cover = Cover(np.vstack([cover.centres, farthest.matrix[widest]]), np.inf)


def top_of_dendrogram(
    points: PointSet, cover: Cover, linkage: str, leaves: int, seed: int
) -> Dendrogram:
    """Cluster the rows into ``leaves`` groups and merge them. The result is empty with fewer rows than leaves.

    Raises ``ValueError`` if the leaves are still not compact with ``MAX_CELLS`` cells, as happens with single linkage
    on uniformly distributed rows.
    """
    if linkage not in REDUCTIONS or not 2 <= leaves <= INITIAL_CELLS:
        raise ValueError(
            f"Choose a linkage from {tuple(REDUCTIONS)}, and from 2 to {INITIAL_CELLS} leaves."
        )
    if points.count < leaves:
        return Dendrogram(
            create_local_df(points.spark, [], "id long, leaf long"),
            create_local_df(points.spark, [], _NODE_SCHEMA),
        )

    while True:
        leaf_points, max_link_distance = _assign_leaves(
            points, cover, linkage, leaves, seed
        )
        distances, sizes = compute_linkage_distances(
            leaf_points, leaves, linkage, WITNESSES_PER_LEAF, seed + 2, close_in=True
        )
        children, heights = compute_merges(distances, sizes, linkage)
        max_spread = (
            max_link_distance if linkage == "single" else distances.diagonal().max()
        )
        if max_spread <= SLACK_FACTOR * heights[0] or not cover.radius:
            members_df = materialize(leaf_points.label_table().toDF("id", "leaf"))
            return Dendrogram(
                members_df,
                create_local_df(
                    points.spark,
                    _build_node_rows(sizes.tolist(), children, heights),
                    _NODE_SCHEMA,
                ),
            )
        if len(cover.centres) >= MAX_CELLS:
            raise ValueError(
                f"{MAX_CELLS} cells do not show {leaves} separate groups under {linkage} linkage."
            )
        cover = cover.refined(points, 2 * len(cover.centres))


def _assign_leaves(
    points: PointSet, cover: Cover, linkage: str, leaves: int, seed: int
) -> tuple[PointSet, float]:
    """Return the rows labelled by leaf, and the largest distance linking a row to a cell or a cell to a leaf."""
    cell_points = cover.cells(points)
    num_cells = len(cover.centres)
    if num_cells <= leaves:
        return (
            _split_duplicates_into_leaves(cell_points, num_cells, leaves),
            cover.radius,
        )
    children, heights = compute_merges(
        *compute_linkage_distances(
            cell_points, num_cells, linkage, REPRESENTATIVES_PER_CELL, seed + 1
        ),
        linkage,
    )
    cell_to_leaf = cut_tree(num_cells, children, leaves)
    return cell_points.relabelled(lambda batch: cell_to_leaf[batch.labels[:, 0]]), max(
        cover.radius, heights[-leaves]
    )


def _split_duplicates_into_leaves(
    cell_points: PointSet, count: int, leaves: int
) -> PointSet:
    """Move some duplicate rows into singleton leaves when there are fewer distinct rows than leaves."""
    first_rows = select_lowest_scoring(
        cell_points, lambda batch: np.zeros(len(batch.ids)), leaves, count
    )
    duplicate_ids = np.sort(first_rows.ids[1:][np.diff(first_rows.labels) == 0])[
        : leaves - count
    ]

    def assign_labels(batch: Batch) -> np.ndarray:
        return np.where(
            np.isin(batch.ids, duplicate_ids),
            count + np.searchsorted(duplicate_ids, batch.ids),
            batch.labels[:, 0],
        )

    return cell_points.relabelled(assign_labels)


def _build_node_rows(
    sizes: list[int], children: list[tuple[int, int]], heights: list[float]
) -> list[tuple]:
    parents = {
        child: node for node, pair in enumerate(children, len(sizes)) for child in pair
    }
    nodes = [(None, None, size, None) for size in sizes]
    for (left, right), height in zip(children, heights):
        sizes = [*sizes, sizes[left] + sizes[right]]
        nodes.append((left, right, sizes[-1], height))
    return [(node, parents.get(node), *fields) for node, fields in enumerate(nodes)]
