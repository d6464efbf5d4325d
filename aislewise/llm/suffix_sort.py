"""Fixed-depth most-significant-digit (MSD) radix sort of suffixes, which makes identical windows adjacent."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from aislewise.llm.arrays import (
    GOLDEN,
    TextBuffer,
    find_group_offsets,
    sliding_number_view,
    mix_bits,
)

_DIGIT_BYTES = 4
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    Each run has the index of its ``text`` in the batch, its starting byte ``position`` and its number of ``windows``.
    """

    text: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    digit: np.ndarray


def max_run_length(width: int) -> int:
    """Return the number of anchor positions in a window, which is also the most windows that can share an anchor."""
    return width // 2 + 1


def find_anchor_runs(texts: TextBuffer, width: int) -> AnchorRuns:
    """Compute the leading radix digit of every window of ``width`` bytes. Texts must be at least that long.

    The first bytes of a suffix would make a poor leading digit: they are skewed and differ between adjacent windows.
    Instead, each substring of half the width gets a hash from its bytes, and the digit is a hash of the window's
    *anchor* (minimizer), the substring with the lowest one. Identical windows have identical anchors, and adjacent
    windows usually share an anchor.
    """
    data, offsets = texts
    num_candidates = max_run_length(width)
    anchor_length = width - num_candidates + 1
    prefixes = sliding_number_view(data)[: offsets[-1] - anchor_length + 1] << 8 * max(
        0, 8 - anchor_length
    )
    hashes = (prefixes * GOLDEN & ~_LOW_32_BITS_MASK) | np.arange(
        len(prefixes), dtype=np.uint64
    )
    covered = 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step

    is_boundary = np.ones(len(hashes) + 1, bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets[:-1]] = is_boundary[offsets[1:] - width + 1] = True
    boundaries = np.flatnonzero(is_boundary)
    text_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid = np.flatnonzero(boundaries[:-1] + width <= offsets[text_idx + 1])
    starts = boundaries[valid]
    anchors = (hashes[starts] & _LOW_32_BITS_MASK).view(np.int64)
    return AnchorRuns(
        text_idx[valid],
        starts,
        boundaries[valid + 1] - starts,
        hash_digit(data, anchors, anchor_length),
    )


def hash_digit(data: bytes, positions: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each position to a 48-bit digit. Collisions only make a suffix group larger."""
    words = sliding_number_view(data)
    digits = np.zeros(len(positions), np.uint64)
    for depth in range(0, length, 8):
        digits = mix_bits(
            digits + (words[positions + depth] << 8 * max(0, depth + 8 - length))
        )
    return digits >> 16


def find_repeated_windows(
    data: bytes,
    positions: np.ndarray,
    group_ids: np.ndarray,
    doc_ids: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the windows at ``positions`` that duplicate a window with a smaller document id.

    The input must be sorted by ``group_ids``. Each pass sorts the groups by the next bytes of their suffixes and drops
    singleton groups. After ``width`` bytes, the remaining groups are exactly the repeated windows.
    """
    words = sliding_number_view(data, ">u4").astype(np.uint32)
    suffixes = np.arange(len(positions))
    group_ids = group_ids.astype(np.uint64)
    for depth in range(0, width, _DIGIT_BYTES):
        keys = group_ids << 32 | words[depth:][positions] >> 8 * max(
            0, depth + _DIGIT_BYTES - width
        )
        if depth and np.array_equal(
            keys[1:] == keys[:-1], group_ids[1:] == group_ids[:-1]
        ):
            continue
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable" if depth else None)
        sizes = np.diff(find_group_offsets(keys[order]))
        order = order[np.repeat(sizes > 1, sizes)]
        suffixes = suffixes[order]
        positions = positions[order]
        group_ids = np.repeat(
            np.arange(np.count_nonzero(sizes > 1), dtype=np.uint64), sizes[sizes > 1]
        )

    is_repeated = np.zeros(len(doc_ids), bool)
    offsets = find_group_offsets(group_ids)
    ids = doc_ids[suffixes]
    is_repeated[suffixes] = ids > np.repeat(
        np.minimum.reduceat(ids, offsets[:-1]), np.diff(offsets)
    )
    return is_repeated
