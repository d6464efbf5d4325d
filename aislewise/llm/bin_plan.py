"""Bin packing over a size histogram: Martello-Toth dominance reduction, then best-fit decreasing on the remainder.

Items of equal size are interchangeable, so both steps process them in bulk. Time and memory depend on the capacity
rather than the number of items, and the resulting plan is one the per-item algorithms could also produce.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A packing pattern shared by ``bins`` bins. ``items`` maps each item size to its count per bin."""

    bins: int
    items: Mapping[int, int]


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Pack ``counts[size]`` items of each size from 1 to ``capacity``."""
    fixed_patterns, remaining = fix_dominant_sets(counts, capacity)
    return fixed_patterns + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Return bin patterns of up to three items that belong to an optimal packing, and the remaining item counts.

    A set dominates another if the other's items can be partitioned so that each subset is no larger than a distinct
    item of the first. If a set dominates all others with the same largest item, fixing it preserves optimality.
    Dominance still holds as items are removed, so the set is fixed as many times as the counts allow.
    """
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(counts)] = list(counts.values())
    patterns = []
    for size in sorted(counts, reverse=True):
        while remaining[size]:
            candidate_counts = remaining[: capacity - size + 1].copy()
            candidate_counts[size : size + 1] -= 1
            dominant_items = _find_dominant_items(candidate_counts)
            if dominant_items is None:
                break
            items = Counter([size, *dominant_items])
            patterns.append(
                BinPattern(
                    min(int(remaining[item]) // n for item, n in items.items()),
                    dict(items),
                )
            )
            remaining[list(items)] -= patterns[-1].bins * np.array(list(items.values()))
    return patterns, {
        size: int(remaining[size]) for size in np.flatnonzero(remaining).tolist()
    }


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    groups: list[tuple[int, BinPattern]] = []

    def add_group(free_space: int, num_bins: int, items: Mapping[int, int]) -> None:
        if num_bins:
            insort(
                groups,
                (free_space, BinPattern(num_bins, items)),
                key=lambda group: group[0],
            )

    for size, pending in sorted(counts.items(), reverse=True):
        while pending:
            index = bisect_left(groups, size, key=lambda group: group[0])
            free_space, (num_bins, items) = (
                groups.pop(index) if index < len(groups) else (capacity, (pending, {}))
            )
            # A bin that receives an item remains the best fit until it has no space for another.
            per_bin = min(free_space // size, pending)
            num_filled = min(num_bins, pending // per_bin)
            add_group(
                free_space - per_bin * size,
                num_filled,
                {**items, size: items.get(size, 0) + per_bin},
            )
            add_group(free_space, num_bins - num_filled if items else 0, items)
            pending -= per_bin * num_filled
    return [pattern for _, pattern in groups]


def _find_dominant_items(counts: np.ndarray) -> list[int] | None:
    """Return the dominant items for a free space of ``len(counts) - 1``, or None if the tests are inconclusive."""
    free_space = len(counts) - 1
    items = np.repeat(np.arange(free_space + 1), np.minimum(counts, 3))
    if len(items) < 2 or items[-1] == free_space or items[:2].sum() > free_space:
        return items[-1:].tolist()
    if len(items) > 2 and items[:3].sum() <= free_space:
        return None

    # At most two items fit. Pair each item with the largest preceding item that fits with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(items, free_space - items, "right"), np.arange(len(items))
        )
        - 1
    )
    larger = items[pair_indices >= 0]
    smaller = items[pair_indices[pair_indices >= 0]]
    best_items = items[
        [-1, pair_indices[-1]] if pair_indices[-1] >= 0 else [-1]
    ].tolist()
    is_dominated = (larger + smaller <= best_items[0]) | (
        smaller <= sum(best_items[1:])
    )
    return best_items if is_dominated.all() else None
