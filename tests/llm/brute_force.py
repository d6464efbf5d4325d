"""Single-machine reference implementations of the text operators."""

import math
import re
from collections import defaultdict
from itertools import combinations

import xxhash


def utf8(text):
    return (text or "").encode()


def fingerprint(text, shingle_words=4):
    words = re.findall(rb"[^\x20\x09-\x0D]+", utf8(text).lower())
    shingles = [
        words[start : start + shingle_words]
        for start in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            component_by_node[src] |= component_by_node[dst]
            component_by_node.update(
                dict.fromkeys(component_by_node[dst], component_by_node[src])
            )
    return component_by_node


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def find_repeated_spans(rows, width):
    """Return each row's (start, length) byte spans covered by windows that occur in a document with a smaller ID."""
    min_id_by_window = defaultdict(lambda: math.inf)
    for doc_id, text in rows:
        for window in _windows(text, width) if doc_id is not None else ():
            min_id_by_window[window] = min(min_id_by_window[window], doc_id)
    spans = []
    for doc_id, text in rows:
        mask = bytearray(len(utf8(text)))
        for start, window in enumerate(_windows(text, width)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                mask[start : start + width] = b"x" * width
        spans.append(
            tuple((match.start(), len(match[0])) for match in re.finditer(b"x+", mask))
        )
    return spans


def between(text, spans):
    boundaries = [
        0,
        *(offset for start, length in spans for offset in (start, start + length)),
        None,
    ]
    return [
        utf8(text)[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
    ]


def min_bin_count(sizes, capacity):
    """Return the optimal number of bins, using bitmask dynamic programming over item subsets."""
    best = {0: (0, capacity)}
    for mask in range(1 << len(sizes)):
        bins, load = best[mask]
        for item, size in enumerate(sizes):
            if not mask >> item & 1:
                candidate = (
                    (bins, load + size) if load + size <= capacity else (bins + 1, size)
                )
                best[mask | 1 << item] = min(
                    candidate, best.get(mask | 1 << item, candidate)
                )
    return best[(1 << len(sizes)) - 1][0]


def best_fit_loads(sizes, capacity):
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def _windows(text, width):
    content = utf8(text)
    return (content[start : start + width] for start in range(len(content) - width + 1))
