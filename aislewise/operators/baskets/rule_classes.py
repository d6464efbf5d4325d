"""Top rules and total rule counts for small groups of baskets, computed without enumerating every rule.

When one or two baskets make an itemset frequent, a basket of k items yields about 3**k rules. However, a rule's
metrics depend only on the *covers* of its antecedent and consequent: the sets of baskets containing them. There are
few covers, one per closed itemset. Cover pairs are ranked by lift, and only the top pairs are expanded into rules,
in item order.
"""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import reduce
from operator import and_
from typing import NamedTuple

Itemset = tuple[str, ...]


class Rule(NamedTuple):
    """An association rule with its joint, total, antecedent and consequent basket counts."""

    antecedent: Itemset
    consequent: Itemset
    baskets: int
    total_baskets: int
    antecedent_baskets: int
    consequent_baskets: int


class BasketSubset(NamedTuple):
    """A subset of the baskets, stored as a bitmap, with its minimum support threshold."""

    cover: int
    min_support: float

    def supports(self, cover: int) -> bool:
        """Return whether an itemset with the given cover is frequent in this subset."""
        return (
            bool(cover & self.cover)
            and (cover & self.cover).bit_count() / self.cover.bit_count()
            >= self.min_support
        )

    def confidence(self, left: int, right: int) -> float:
        """Return the confidence within this subset for antecedent cover ``left`` and consequent cover ``right``."""
        return (left & right & self.cover).bit_count() / (left & self.cover).bit_count()

    def lift(self, left: int, right: int) -> float:
        """Return the lift within this subset for antecedent cover ``left`` and consequent cover ``right``."""
        return self.confidence(left, right) / self.confidence(self.cover, right)


class BasketBitmapIndex:
    """An index from each item to its cover: an integer bitmap with a bit set for every basket containing it."""

    def __init__(self, covers: Mapping[str, int], total_baskets: int) -> None:
        self._covers = dict(sorted(covers.items()))
        self._total = total_baskets
        # An extra sentinel bit distinguishes the empty itemset from items that occur in every basket.
        self._no_items = (2 << total_baskets) - 1

    @classmethod
    def of(cls, chunks: Iterable[Mapping]) -> BasketBitmapIndex:
        """Build an index from materialized chunks, numbering the baskets in chunk order."""
        covers, total_baskets = defaultdict(int), 0
        for chunk in chunks:
            for item, postings in zip(chunk["_items"], chunk["_holders"]):
                covers[item] |= sum(
                    1 << total_baskets + basket_idx for basket_idx in postings
                )
            total_baskets += chunk["_size"]
        return cls(covers, total_baskets)

    def rules(self, min_support: float, min_confidence: float) -> Iterator[Rule]:
        """Lazily yield all rules, ordered by descending lift, then antecedent, then consequent."""
        by_lift = defaultdict(list)
        for joint_cover in self._frequent_covers(self._covers, min_support):
            side_covers = self._frequent_covers(
                self._items_in(joint_cover), min_support
            )
            for left in (
                cover
                for cover in side_covers
                if joint_cover.bit_count() / cover.bit_count() >= min_confidence
            ):
                for right in (
                    cover for cover in side_covers if left & cover == joint_cover
                ):
                    by_lift[
                        Fraction(
                            joint_cover.bit_count(),
                            left.bit_count() * right.bit_count(),
                        )
                    ].append((left, right))
        for lift in sorted(by_lift, reverse=True):
            yield from heapq.merge(
                *(self._expand(left, right) for left, right in by_lift[lift])
            )

    def rule_counts(
        self, subsets: Sequence[BasketSubset], min_confidence: float
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (antecedent cover, consequent cover, rule count) for the rules that hold in all ``subsets``."""
        for basket_bit in (
            1 << idx for idx in range(self._total) if subsets[0].cover >> idx & 1
        ):
            for (left, right), count in self._splits(basket_bit, subsets).items():
                # Count each rule only at the first basket that contains it, to avoid double counting.
                is_new = (
                    self._no_items not in (left, right)
                    and not left & right & subsets[0].cover & basket_bit - 1
                )
                if is_new and all(
                    subset.confidence(left, right) >= min_confidence
                    for subset in subsets
                ):
                    yield left, right, count

    def classes(
        self, min_support: float, min_confidence: float
    ) -> Iterator[tuple[Rule, int]]:
        """Yield each equivalence class as a rule between the closures of its two sides, with its rule count."""
        for left, right, count in self.rule_counts(
            [BasketSubset(2**self._total - 1, min_support)], min_confidence
        ):
            counts = (
                (left & right).bit_count(),
                self._total,
                left.bit_count(),
                right.bit_count(),
            )
            yield Rule(
                tuple(self._items_in(left)), tuple(self._items_in(right)), *counts
            ), count

    def holders(self) -> dict[str, list[int]]:
        """Return the indices of the baskets that contain each item."""
        basket_indices = range(self._total)
        return {
            item: [idx for idx in basket_indices if cover >> idx & 1]
            for item, cover in self._covers.items()
        }

    def _splits(
        self, basket_bit: int, subsets: Sequence[BasketSubset]
    ) -> Counter[tuple[int, int]]:
        """Count the pairs of disjoint, jointly frequent itemsets in one basket, keyed by their covers."""
        split_counts = Counter({(self._no_items, self._no_items): 1})
        for cover, num_items in Counter(
            map(self._covers.get, self._items_in(basket_bit))
        ).items():
            on_one_side = 2**num_items - 1
            on_both_sides = 3**num_items - 2 * 2**num_items + 1
            for (left, right), count in list(split_counts.items()):
                if all(subset.supports(left & right & cover) for subset in subsets):
                    split_counts[left & cover, right] += count * on_one_side
                    split_counts[left, right & cover] += count * on_one_side
                    if on_both_sides:
                        split_counts[left & cover, right & cover] += (
                            count * on_both_sides
                        )
        return split_counts

    def _frequent_covers(self, items: Iterable[str], min_support: float) -> set[int]:
        frequent = set()
        for item_cover in {self._covers[item] for item in items}:
            candidates = {item_cover, *(item_cover & other for other in frequent)}
            frequent |= {
                cover
                for cover in candidates
                if cover and cover.bit_count() / self._total >= min_support
            }
        return frequent

    def _expand(self, left: int, right: int) -> Iterator[Rule]:
        counts = (
            (left & right).bit_count(),
            self._total,
            left.bit_count(),
            right.bit_count(),
        )
        for antecedent in self._itemsets(left, self._items_in(left), right):
            remaining_items = [
                item for item in self._items_in(right) if item not in antecedent
            ]
            for consequent in self._itemsets(right, remaining_items, self._no_items):
                yield Rule(antecedent, consequent, *counts)

    def _itemsets(
        self, cover: int, items: Sequence[str], other_cover: int
    ) -> Iterator[Itemset]:
        """Yield, in order, the subsets of ``items`` with this ``cover`` that leave an itemset with ``other_cover``."""
        other_items = self._items_in(other_cover)
        stack = [((), 0)]
        while stack:
            prefix, idx = stack.pop()
            if idx < len(items) and self._can_finish(
                prefix, cover, items[idx:], other_items, other_cover
            ):
                extended = (*prefix, items[idx])
                stack += [(prefix, idx + 1), (extended, idx + 1)]
                if self._can_finish(extended, cover, (), other_items, other_cover):
                    yield extended

    def _can_finish(
        self,
        prefix: Itemset,
        cover: int,
        items: Sequence[str],
        other_items: Sequence[str],
        other_cover: int,
    ) -> bool:
        if self._cover_of(set(other_items) - set(prefix)) != other_cover:
            return False
        extra_baskets = self._cover_of(prefix) & ~cover
        if not extra_baskets:
            return True
        # Each extra basket must be excluded by some item. Items with the same cover are interchangeable.
        item_by_cover = {self._covers[item]: item for item in items}
        extra_indices = (
            idx for idx in range(extra_baskets.bit_length()) if extra_baskets >> idx & 1
        )
        candidates = min(
            (
                [
                    item
                    for bitmap, item in item_by_cover.items()
                    if not bitmap >> idx & 1
                ]
                for idx in extra_indices
            ),
            key=len,
        )
        return any(
            self._can_finish((*prefix, item), cover, items, other_items, other_cover)
            for item in candidates
        )

    def _items_in(self, cover: int) -> list[str]:
        return [
            item
            for item, item_cover in self._covers.items()
            if item_cover & cover == cover
        ]

    def _cover_of(self, items: Iterable[str]) -> int:
        return reduce(and_, map(self._covers.get, items), self._no_items)
