"""The rows of one region as a task holds them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from aislewise.operators.neighbours.tree import (
    SAMPLE_PER_LEAF,
    Extents,
    SplitTree,
    NodePredicate,
)
from aislewise.operators.vectors.points import vectors_to_matrix

LEAF_ROWS = 1024
NO_LEAF = -1
_ROWS_PER_CHUNK = 8_192
_CANDIDATES_PER_CHUNK = 262_144


class Block:
    """A region's ``rows`` in id order, divided further by a tree of their own so that searches can skip most."""

    def __init__(self, rows: pa.Table, spread: np.ndarray) -> None:
        self._arrived, self.spread = rows, spread
        ids = rows["id"].to_numpy()
        self._order = np.argsort(ids, kind="stable")
        self.ids = ids[self._order]
        self.vectors = np.empty((len(ids), len(spread)))
        # Sorting the table, and then making a matrix of it, would copy the whole region up to four times.
        places = np.argsort(self._order)
        for start in range(0, len(ids), _ROWS_PER_CHUNK):
            self.vectors[places[start : start + _ROWS_PER_CHUNK]] = self.vectors_of(
                rows.slice(start, _ROWS_PER_CHUNK)
            )
        stride = max(1, LEAF_ROWS // (2 * SAMPLE_PER_LEAF))
        tree = SplitTree.grow(self.vectors[::stride] / spread, LEAF_ROWS / stride)
        runs = np.split(
            self.vectors, range(_ROWS_PER_CHUNK, len(self.ids), _ROWS_PER_CHUNK)
        )
        self.leaves = dict(
            _group_indices_by_value(
                np.concatenate([tree.leaves_of(run / spread) for run in runs])
            )
        )
        figures = Extents.blank(tree)
        for leaf, hosts in self.leaves.items():
            figures[:, leaf] = Extents.measure(self.vectors[hosts] / spread)
        self.extents = Extents.gather(tree, figures)

    @cached_property
    def rows(self) -> pa.Table:
        """The region as a table in id order, which is made only for those who need more than ids and vectors."""
        return self._arrived.take(self._order)

    def release_table(self) -> None:
        """Free the table that the region arrived in. From then on its vectors are in the matrix but not in ``rows``."""
        self.rows = self._arrived.drop_columns("vector").take(self._order)
        del self._arrived, self._order

    def vectors_of(self, rows: pa.Table) -> np.ndarray:
        """The ``vector`` column of hosts or visitors as a matrix."""
        return vectors_to_matrix(rows["vector"], len(self.spread))

    def tour(
        self,
        scaled: np.ndarray,
        reach: np.ndarray,
        first: np.ndarray,
        roughly: bool = False,
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(leaf, visitors)``: each visitor's ``first`` leaf, if any, and then the others within its ``reach``.

        The caller may shorten ``reach`` on the way, as it finds neighbours. A tour that is planned ``roughly`` is
        quicker to plan, and also takes in some leaves just out of reach.
        """
        yield from (
            (leaf, visitors)
            for leaf, visitors in _group_indices_by_value(first)
            if leaf in self.leaves
        )
        in_reach = (
            self.extents.leaves_roughly_in_reach
            if roughly
            else self.extents.leaves_in_reach
        )
        for leaf, visitors in in_reach(scaled, reach):
            yield leaf, visitors[first[visitors] != leaf]


def find_leaves_in_radius(
    extents: Extents,
    scaled: np.ndarray,
    reach: np.ndarray,
    wanted: NodePredicate | None = None,
) -> pa.Array:
    """For each row, the list of the ``wanted`` leaves within its ``reach``."""
    # A row that lacks the widest column reaches every leaf, so the lists are filled in place and not sorted.
    narrow = np.min_scalar_type(len(scaled))
    found = []
    offsets = np.zeros(len(scaled) + 1, np.int64)
    for leaf, rows in extents.leaves_in_reach(scaled, reach, wanted):
        found.append((leaf, rows.astype(narrow)))
        offsets[rows + 1] += 1
    offsets = offsets.cumsum()
    leaves = np.empty(offsets[-1], np.int64)
    ends = offsets[:-1].copy()
    for leaf, rows in found:
        leaves[ends[rows]] = leaf
        ends[rows] += 1
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), leaves)


def find_top_leaves(
    extents: Extents,
    scaled: np.ndarray,
    reach: np.ndarray,
    most: np.ndarray,
    wanted: NodePredicate | None = None,
) -> pa.Array:
    """Like :func:`leaf_lists`, but only each row's ``most`` likeliest leaves, in that order."""

    def thinned(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        row, leaf, remoteness = concat_array_tuples(
            parts, np.int64, np.int64, np.float64
        )
        order = np.lexsort((leaf, remoteness, row))
        kept = order[
            np.arange(len(order)) - np.searchsorted(row[order], row[order])
            < most[row[order]]
        ]
        return row[kept], leaf[kept], remoteness[kept]

    held, added = [], 0
    for leaf, rows in extents.leaves_in_reach(scaled, reach, wanted):
        held.append(
            (rows, np.full(len(rows), leaf), extents.remoteness(leaf, scaled, rows))
        )
        added += len(rows)
        if added > _CANDIDATES_PER_CHUNK:
            held, added = [thinned(held)], 0
    return collect_lists_by_row(len(scaled), *thinned(held)[:2])


def collect_lists_by_row(
    count: int, row: np.ndarray, values: np.ndarray | pa.Array
) -> pa.Array:
    """One list for each of ``count`` rows, where ``values[i]`` belongs to ``row[i]``."""
    offsets = np.append(0, np.bincount(row, minlength=count).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, values.take(np.argsort(row, kind="stable"))
    )


def concat_array_tuples(
    parts: Iterable[tuple[np.ndarray, ...]], *types: type
) -> list[np.ndarray]:
    """Join tuples of arrays column by column; without any parts the columns are empty arrays of ``types``."""
    return [
        np.concatenate(column)
        for column in zip([np.empty(0, kind) for kind in types], *parts)
    ]


def _group_indices_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    different, starts = np.unique(values[order], return_index=True)
    return zip(different.tolist(), np.split(order, starts[1:]))
