"""A deterministic finite automaton (DFA) that accepts exactly the token sequences produced by byte-pair encoding.

The construction follows Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA" (2024). It starts
from one state with a self-loop for every base symbol, then applies each merge ``left + right = merged``:

- every state with a ``left`` transition gains a ``merged`` transition to the target of ``right``;
- ``left`` transitions are redirected to a copy of their previous target that has no ``right`` transition.

Every word corresponds to exactly one path from the start state, and the labels on that path are its tokens.

All transitions with the same label share a target, so a state is represented by its forbidden labels. Forbidding a
label also forbids the tokens that later merges form by extending it on the right. Those descendants are indexed
directly after the label, which compresses each row of the transition table from the whole vocabulary to a few
intervals of forbidden labels (gaps).
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Mapping, Sequence

import numpy as np

from aislewise.llm.arrays import counts_to_offsets

Merge = tuple[int, int, int]

# A symbol is a byte value, plus WORD_END if the vocabulary marks it as end-of-word.
WORD_END = 256
_SYMBOLS = 512
_NONE = -1

# Below this many words, a vectorized step is slower than processing each word individually.
_MIN_VECTORIZED_WORDS = 16


class TokenAutomaton:
    """A compiled BPE tokenization DFA. ``symbols`` maps base tokens to their symbols; ``merges`` is in rank order."""

    def __init__(self, symbols: Mapping[int, int], merges: Sequence[Merge]) -> None:
        vocab = {token: chr(symbol) for token, symbol in symbols.items()}
        indices, subtree_sizes = _assign_label_indices(list(symbols), merges)
        start_state = array("i")
        targets = dict.fromkeys([_NONE, *symbols], start_state)
        for (left, right, merged), subtree_size in zip(merges, subtree_sizes):
            # Skip merges whose tokens can never be adjacent.
            if (
                left in targets
                and right in targets
                and bisect_right(targets[left], indices[right]) % 2 == 0
            ):
                vocab[merged] = vocab[left] + vocab[right]
                targets[merged] = targets[right]
                targets[left] = _add_interval(
                    targets[left], indices[right], indices[right] + subtree_size
                )

        # Token-indexed tables have an extra trailing entry for the _NONE sentinel.
        size = max(indices) + 2
        states = {id(gaps): gaps for gaps in targets.values()}
        offsets = {state: index * size for index, state in enumerate(states)}
        dtype = np.min_scalar_type(len(states) * size)
        self._gaps = np.concatenate(
            [
                np.asarray(gaps).astype(dtype) + offsets[state]
                for state, gaps in states.items()
            ]
        )
        self._row_after = _build_lookup_table(
            {token: offsets[id(gaps)] for token, gaps in targets.items()}, size, dtype
        )
        self._places = _build_lookup_table(indices, size, dtype)
        self._lengths = _build_lookup_table(
            {token: len(text) for token, text in vocab.items()}, size, np.int64
        )
        self._labels = _LabelTrie(vocab, size)

    def has_arc(self, prev_tokens: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Check whether the state after each previous token (-1 for the start state) has a transition on its label."""
        return (
            np.searchsorted(
                self._gaps, self._row_after[prev_tokens] + self._places[labels], "right"
            )
            & 1
            == 0
        )

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the non-empty words delimited by ``offsets``, returning the tokens and per-word token offsets.

        Each vectorized step advances all words by trying their longest matching label. At a dead end, a word
        backtracks one transition and tries the next shorter label. Only one path reaches any position in a word,
        so the work is linear in its length. The last few words are finished individually, regardless of length.
        """
        longest_matches = self._labels.longest_from_each_place(symbols, offsets)
        tokens_by_end = np.full(len(symbols), _NONE, np.int32)
        starts, ends = offsets[:-1], offsets[1:]
        pos, label = starts, longest_matches[starts]
        while len(pos) >= _MIN_VECTORIZED_WORDS:
            prev_tokens = np.where(pos > starts, tokens_by_end[pos - 1], _NONE)
            must_backtrack = label == _NONE
            can_advance = self.has_arc(prev_tokens, label) & ~must_backtrack
            tokens_by_end[pos[must_backtrack] - 1] = _NONE
            label = np.where(must_backtrack, prev_tokens, label)
            pos = pos + self._lengths[label] * (
                can_advance.view(np.int8) - must_backtrack.view(np.int8)
            )
            tokens_by_end[pos[can_advance] - 1] = label[can_advance]
            label = np.where(
                can_advance, longest_matches[pos], self._labels.shorter[label]
            )
            active = np.flatnonzero(pos < ends)
            pos = pos[active]
            label = label[active]
            starts = starts[active]
            ends = ends[active]
        for word_state in np.column_stack([pos, label, starts, ends]).tolist():
            self._finish_word(
                memoryview(longest_matches), memoryview(tokens_by_end), *word_state
            )
        end_positions = np.flatnonzero(tokens_by_end != _NONE)
        return tokens_by_end[end_positions], np.searchsorted(end_positions, offsets)

    def _finish_word(
        self,
        longest_matches: memoryview,
        tokens_by_end: memoryview,
        pos: int,
        label: int,
        start: int,
        end: int,
    ) -> None:
        tables = (
            self._gaps,
            self._row_after,
            self._places,
            self._lengths,
            self._labels.shorter,
        )
        gaps, row_offsets, indices, lengths, next_shorter = map(memoryview, tables)
        while pos < end:
            prev_token = tokens_by_end[pos - 1] if pos > start else _NONE
            if label == _NONE:
                tokens_by_end[pos - 1] = _NONE
                pos = pos - lengths[prev_token]
                label = next_shorter[prev_token]
            elif bisect_right(gaps, row_offsets[prev_token] + indices[label]) % 2:
                label = next_shorter[label]
            else:
                pos += lengths[label]
                tokens_by_end[pos - 1], label = label, longest_matches[pos]


class _LabelTrie:
    """A trie for longest-prefix matching. Each edge is a bit in a node-by-symbol bitmap; its rank is the child node."""

    def __init__(self, vocab: Mapping[int, str], size: int) -> None:
        prefixes = {
            text[:end] for text in vocab.values() for end in range(1, len(text) + 1)
        }
        token_by_text = {text: token for token, text in vocab.items()}
        nodes, edges, matches = {"": 0}, [], [_NONE]
        for prefix in sorted(sorted(prefixes), key=len):
            parent, nodes[prefix] = nodes[prefix[:-1]], len(nodes)
            edges.append(parent * _SYMBOLS + ord(prefix[-1]))
            matches.append(token_by_text.get(prefix, matches[parent]))
        edges = np.array(edges, np.uint64)
        self._bits = np.zeros(len(nodes) * _SYMBOLS // 64, np.uint64)
        np.bitwise_or.at(self._bits, edges >> 6, np.uint64(1) << (edges & 63))
        self._ranks = counts_to_offsets(np.bitwise_count(self._bits)).astype(np.int32)
        self._best = np.array(matches, np.int32)
        self.shorter = _build_lookup_table(
            {token: matches[nodes[text[:-1]]] for token, text in vocab.items()},
            size,
            np.int32,
        )

    def longest_from_each_place(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        deepest_nodes = np.zeros(len(symbols) + 1, np.int64)
        within_word = np.ones(len(symbols) + 1, bool)
        within_word[offsets] = False
        positions = np.arange(len(symbols))
        nodes = 0
        depth = 0
        while len(positions):
            edges = symbols[positions + depth] + np.int64(_SYMBOLS) * nodes
            bits = self._bits[edges >> 6] << (~edges & 63).view(np.uint64)
            matched = np.flatnonzero(bits >> 63)
            positions, depth = positions[matched], depth + 1
            nodes = deepest_nodes[positions] = self._ranks[
                edges[matched] >> 6
            ] + np.bitwise_count(bits[matched])
            active = np.flatnonzero(within_word[positions + depth])
            positions = positions[active]
            nodes = nodes[active]
        return self._best[deepest_nodes]


def _assign_label_indices(
    base_tokens: Sequence[int], merges: Sequence[Merge]
) -> tuple[dict[int, int], list[int]]:
    """Return each token's label index and, for each merge, the size of its right token's subtree.

    That subtree contains the token itself and the descendants created by later merges.
    """
    subtree_sizes = dict.fromkeys(base_tokens, 1)
    for left, right, merged in merges:
        if (
            left not in subtree_sizes
            or right not in subtree_sizes
            or merged in subtree_sizes
        ):
            raise ValueError(
                "Every merge must make a new token out of two earlier ones."
            )
        subtree_sizes[merged] = 1
    offset_from_parent, right_subtree_sizes = {}, []
    for left, right, merged in reversed(merges):
        offset_from_parent[merged] = subtree_sizes[left]
        subtree_sizes[left] += subtree_sizes[merged]
        right_subtree_sizes.append(subtree_sizes[right])
    indices = dict(
        zip(
            base_tokens,
            counts_to_offsets([subtree_sizes[token] for token in base_tokens]).tolist(),
        )
    )
    for left, _, merged in merges:
        indices[merged] = indices[left] + offset_from_parent[merged]
    return indices, right_subtree_sizes[::-1]


def _add_interval(intervals: array, start: int, stop: int) -> array:
    """Merge ``[start, stop)`` into a copy of ``intervals``, the sorted endpoints of disjoint intervals."""
    lo = bisect_left(intervals, start)
    hi = bisect_right(intervals, stop)
    endpoints = [start] * (lo % 2 == 0) + [stop] * (hi % 2 == 0)
    return intervals[:lo] + array("i", endpoints) + intervals[hi:]


def _build_lookup_table(
    values: Mapping[int, int], size: int, dtype: type
) -> np.ndarray:
    table = np.zeros(size, dtype)
    table[list(values)] = list(values.values())
    return table
