"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, built and searched breadth-first."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import find_sorted, ranges

# Must exceed the maximum distance plus the maximum radius, so a range search never matches another node's edges.
_EDGES_PER_NODE = 256


class BkForest(NamedTuple):
    """A forest with one BK-tree per value of the bits in ``mask``. Nodes have at most one child per Hamming distance.

    ``nodes`` holds the roots followed by all other nodes in level order. ``edges`` holds the incoming edge of each
    non-root node in the same order, encoded as the ascending keys ``parent * _EDGES_PER_NODE + distance``.
    """

    mask: np.uint64
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, fingerprints: np.ndarray, mask: np.uint64) -> BkForest:
        """Build a forest by inserting the distinct ``fingerprints`` in ascending order."""
        pending = np.unique(fingerprints)
        keys = pending & mask
        nodes, edges, num_inserted = [pending[:0]], [], 0
        while len(pending):
            unique_keys, first_indices, parents = np.unique(
                keys, return_index=True, return_inverse=True
            )
            nodes.append(pending[first_indices])
            edges.append(unique_keys)
            distances = np.bitwise_count(pending ^ nodes[-1][parents])
            keys = ((num_inserted + parents) * _EDGES_PER_NODE + distances)[
                distances > 0
            ]
            pending = pending[distances > 0]
            num_inserted = num_inserted + len(first_indices)
        return cls(
            mask,
            np.concatenate(nodes),
            np.concatenate([np.zeros(0, np.int32), *edges[1:]]).astype(np.int32),
        )

    def search(self, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all query-node pairs with equal masked bits and Hamming distance at most ``radius``.

        By the triangle inequality, a match below a node at distance ``d`` must be under an edge labeled between
        ``d - radius`` and ``d + radius``; all other edges are pruned.
        """
        num_roots = len(self.nodes) - len(self.edges)
        node_indices = find_sorted(
            self.nodes[:num_roots] & self.mask, queries & self.mask
        )
        query_indices = np.flatnonzero(node_indices >= 0)
        node_indices = node_indices[node_indices >= 0]
        matches = [np.zeros((2, 0), np.int64)]
        while len(query_indices):
            distances = np.bitwise_count(
                queries[query_indices] ^ self.nodes[node_indices]
            )
            matches.append(
                np.stack([query_indices, node_indices])[:, distances <= radius]
            )
            center_keys = (node_indices * _EDGES_PER_NODE + distances).astype(np.int32)
            edge_starts = np.searchsorted(self.edges, center_keys - radius)
            counts = (
                np.searchsorted(self.edges, center_keys + radius, "right") - edge_starts
            )
            query_indices = np.repeat(query_indices, counts)
            node_indices = ranges(num_roots + edge_starts, counts)
        return tuple(np.concatenate(matches, axis=1))
