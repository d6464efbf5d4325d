"""A k-d tree that partitions rows into leaves and finds candidate leaves for nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

SAMPLE_PER_LEAF = 24
_LEAF = -1
_ROWS_PER_CHUNK = 512
_CENTRE_WEIGHT = 0.25
_MIN_ROWS_FOR_BOUNDING_BOX = 4096

# Takes a node and row indices, and returns a mask of the rows that should search that node's subtree.
NodePredicate = Callable[[int, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class SplitTree:
    """An array-backed binary tree of axis-aligned splits, rooted at node 0.

    Node ``i`` routes a row to ``child[i]``, or to ``child[i] + 1`` if its coordinate exceeds ``threshold[i]``.
    A row's coordinates are its values (imputed with ``fill``), a 0/1 missing indicator per column, and its
    missing-value count. Rows with the same missing columns are grouped together, because a column that is
    missing anywhere in a leaf cannot be used to prune that leaf.
    """

    axis: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    fill: np.ndarray

    @classmethod
    def grow(cls, sample: np.ndarray, max_leaf_size: float) -> SplitTree:
        """Split ``sample`` until each leaf has at most ``max_leaf_size`` rows or only identical rows."""
        n_features = sample.shape[1]
        fill = np.nansum(sample, axis=0) / np.maximum(
            (~np.isnan(sample)).sum(axis=0), 1
        )
        coordinates = _build_split_coordinates(sample, fill)
        # Always separate rows with zero, one and several missing values, even if the sample lacks the rarer cases.
        forced_splits = {0: (2 * n_features, 0.0), 2: (2 * n_features, 1.0)}
        node_rows, nodes = [np.arange(len(sample))], []
        for rows in node_rows:
            split = forced_splits.get(len(nodes))
            if not split and len(rows) > max_leaf_size:
                split = _find_best_split(
                    coordinates[rows], n_features, max_leaf_size / 4
                )
            nodes.append((*split, len(node_rows)) if split else (_LEAF, 0.0, _LEAF))
            if split:
                above = coordinates[rows, split[0]] > split[1]
                node_rows += [rows[~above], rows[above]]
        return cls(*map(np.array, zip(*nodes)), fill)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row."""
        coordinates = _build_split_coordinates(vectors, self.fill)
        nodes = np.zeros(len(vectors), np.int64)
        while len(rows := np.flatnonzero(self.child[nodes] != _LEAF)):
            current = nodes[rows]
            nodes[rows] = self.child[current] + (
                coordinates[rows, self.axis[current]] > self.threshold[current]
            )
        return nodes

    def ranges(
        self, leaves: np.ndarray, values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum per subtree of the integer ``values`` assigned to ``leaves``."""
        limits = np.iinfo(np.int64)
        mins = np.full(len(self.child), limits.max)
        maxs = np.full(len(self.child), limits.min)
        np.minimum.at(mins, leaves, values)
        np.maximum.at(maxs, leaves, values)
        for node, children in self.branches_upward():
            mins[node], maxs[node] = mins[children].min(), maxs[children].max()
        return mins, maxs

    def branches_upward(self) -> Iterator[tuple[int, slice]]:
        """Yield ``(node, children)`` for each internal node, bottom-up."""
        for node in np.flatnonzero(self.child != _LEAF)[::-1]:
            yield node, slice(self.child[node], self.child[node] + 2)


@dataclass(frozen=True)
class Extents:
    """Column statistics for each node's subtree: lower and upper bounds, non-missing count and sum."""

    tree: SplitTree
    low: np.ndarray
    high: np.ndarray
    filled: np.ndarray
    total: np.ndarray

    @staticmethod
    def blank(tree: SplitTree) -> np.ndarray:
        """Return the four statistics for every node and column, initialized for a tree with no rows."""
        return np.tile(
            np.reshape([np.inf, -np.inf, 0.0, 0.0], (4, 1, 1)),
            (1, len(tree.child), len(tree.fill)),
        )

    @staticmethod
    def measure(vectors: np.ndarray) -> np.ndarray:
        """Compute the four statistics for one leaf. A column with a missing value is unbounded."""
        low = np.fmax(vectors.min(axis=0), -np.inf)
        high = np.fmin(vectors.max(axis=0), np.inf)
        return np.stack(
            [low, high, (~np.isnan(vectors)).sum(axis=0), np.nansum(vectors, axis=0)]
        )

    @classmethod
    def gather(cls, tree: SplitTree, stats: np.ndarray) -> Extents:
        """Aggregate leaf statistics up to the root, updating ``stats`` in place."""
        low, high, counts, sums = stats
        for node, children in tree.branches_upward():
            stats[:, node] = (
                low[children].min(0),
                high[children].max(0),
                counts[children].sum(0),
                sums[children].sum(0),
            )
        return cls(tree, low, high, counts, sums)

    def filled_leaves(self) -> np.ndarray:
        """Return the indices of the non-empty leaves."""
        return np.flatnonzero((self.tree.child == _LEAF) & self.filled.any(axis=1))

    def leaves_in_reach(
        self,
        vectors: np.ndarray,
        radii: np.ndarray,
        predicate: NodePredicate | None = None,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, rows)`` for every leaf that may contain a point within those rows' search ``radii``.

        There are no false negatives. ``radii`` is re-read at every node, and a NaN radius ends that row's search.
        """
        observed_fraction = (~np.isnan(vectors)).mean(axis=1) * (1 + 1e-9)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            if not self.filled[node].any():
                continue
            if predicate:
                rows = rows[predicate(node, rows)]
            rows = rows[
                self._squared_gaps(node, vectors, rows)
                <= radii[rows] ** 2 * observed_fraction[rows]
            ]
            child = self.tree.child[node]
            if len(rows) and child == _LEAF:
                yield node, rows
            elif len(rows):
                stack += [(child, rows), (child + 1, rows)]

    def leaves_roughly_in_reach(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Like :meth:`leaves_in_reach`, but faster, with a few more false positives and still no false negatives.

        Large nodes compute distances over all columns. Small nodes reuse the parent's bounding box, tightened
        along the split axis.
        """
        observed_fraction = (~np.isnan(vectors)).mean(axis=1) * (1 + 1e-9)
        columns = np.ascontiguousarray(vectors.T)
        sizes = self.filled.max(axis=1)
        boxes = np.stack([self.low, self.high], axis=2)
        stack = [(0, len(columns), np.arange(len(vectors)), None, None)]
        while stack:
            node, axis, rows, sq_dists, box = stack.pop()
            if not sizes[node]:
                continue
            if axis >= len(columns) or sizes[node] >= _MIN_ROWS_FOR_BOUNDING_BOX:
                sq_dists, box = self._squared_gaps(node, vectors, rows), boxes[node]
            else:
                values, parent_bounds, box = (
                    columns[axis].take(rows),
                    box[axis],
                    box.copy(),
                )
                box[axis] = boxes[node, axis]
                sq_dists = sq_dists + (
                    _distance_outside_range(values, *box[axis]) ** 2
                    - _distance_outside_range(values, *parent_bounds) ** 2
                )
            in_radius = np.flatnonzero(
                ~(sq_dists > radii.take(rows) ** 2 * observed_fraction.take(rows))
            )
            rows, sq_dists, child = (
                rows.take(in_radius),
                sq_dists.take(in_radius),
                self.tree.child[node],
            )
            if len(rows) and child == _LEAF:
                yield node, rows
            elif len(rows):
                stack += [
                    (next_node, self.tree.axis[node], rows, sq_dists, box)
                    for next_node in (child, child + 1)
                ]

    def nearby_leaves_having(
        self, vectors: np.ndarray, columns: np.ndarray, min_count: int
    ) -> np.ndarray:
        """Find a nearby leaf for each row, with at least ``min_count`` values in its target column if possible."""
        n_features = vectors.shape[1]
        centroids = self.total / np.maximum(self.filled, 1)
        nodes = np.zeros(len(vectors), np.int64)
        while len(rows := np.flatnonzero(self.tree.child[nodes] != _LEAF)):
            current = nodes[rows]
            axis, children = self.tree.axis[current], (
                self.tree.child[current],
                self.tree.child[current] + 1,
            )
            left_count, right_count = (
                self.filled[child, columns[rows]] for child in children
            )
            value = vectors[rows, axis % n_features]
            right_is_closer = value > self.tree.threshold[current]
            route_by_count = (axis >= n_features) | (
                np.minimum(left_count, right_count) < min_count
            )
            unrouted = np.flatnonzero(np.isnan(value) & ~route_by_count)
            for start in range(0, len(unrouted), _ROWS_PER_CHUNK):
                chunk = unrouted[start : start + _ROWS_PER_CHUNK]
                sq_dists = [
                    np.nansum(
                        (vectors[rows[chunk]] - centroids[child[chunk]]) ** 2, axis=1
                    )
                    for child in children
                ]
                right_is_closer[chunk] = sq_dists[1] < sq_dists[0]
            nodes[rows] = children[0] + np.where(
                route_by_count, right_count > left_count, right_is_closer
            )
        return nodes

    def remoteness(
        self, leaf: int, vectors: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Score a leaf for each row as bounding-box distance plus weighted centroid distance. Lower is better."""
        centroid = self.total[leaf] / np.where(
            self.filled[leaf], self.filled[leaf], np.nan
        )
        centroid_dists = np.sqrt(np.nansum((vectors[rows] - centroid) ** 2, axis=1))
        return (
            np.sqrt(self._squared_gaps(leaf, vectors, rows))
            + _CENTRE_WEIGHT * centroid_dists
        )

    def _squared_gaps(
        self, node: int, vectors: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from ``rows`` to a node's bounding box, in cache-sized chunks."""
        sq_dists = np.empty(len(rows))
        for start in range(0, len(rows), _ROWS_PER_CHUNK):
            chunk = slice(start, start + _ROWS_PER_CHUNK)
            axis_dists = _distance_outside_range(
                vectors.take(rows[chunk], axis=0), self.low[node], self.high[node]
            )
            sq_dists[chunk] = np.einsum("ij,ij->i", axis_dists, axis_dists)
        return sq_dists


def _distance_outside_range(
    values: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return each value's distance to its range, or 0 if it is in range or missing."""
    return np.fmax(np.maximum(low - values, values - high), 0.0)


def _build_split_coordinates(vectors: np.ndarray, fill: np.ndarray) -> np.ndarray:
    missing = np.isnan(vectors)
    return np.column_stack(
        [np.where(missing, fill, vectors), missing, missing.sum(axis=1)]
    )


def _find_best_split(
    coordinates: np.ndarray, n_features: int, min_leaf_size: float
) -> tuple[int, float] | None:
    """Split on missingness if it is common, otherwise maximize variance reduction, which favours gaps in the data."""
    n_rows = len(coordinates)
    missing_per_row = coordinates[:, -1]
    if np.count_nonzero(missing_per_row > missing_per_row.min()) >= max(
        min_leaf_size / 4, 1
    ):
        return 2 * n_features, missing_per_row.min()
    missing_per_column = coordinates[:, n_features : 2 * n_features].sum(axis=0)
    minority_counts = np.minimum(missing_per_column, n_rows - missing_per_column)
    if minority_counts.max() >= max(min_leaf_size, 1):
        return n_features + int(minority_counts.argmax()), 0.5

    sorted_values = np.sort(coordinates[:, :n_features], axis=0)
    n_left = np.arange(1.0, n_rows)[:, None]
    is_valid = sorted_values[1:] > sorted_values[:-1]
    if not is_valid.any():
        return None
    is_balanced = is_valid & (
        np.minimum(n_left, n_rows - n_left) >= max(min_leaf_size, n_rows / 16)
    )
    gain = np.cumsum(sorted_values - sorted_values.mean(axis=0), axis=0)[:-1] ** 2 / (
        n_left * (n_rows - n_left)
    )
    row, axis = divmod(
        int(
            np.where(
                is_balanced if is_balanced.any() else is_valid, gain, -1.0
            ).argmax()
        ),
        n_features,
    )
    return axis, sorted_values[row, axis]
