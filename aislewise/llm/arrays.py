"""NumPy helpers for vectorized processing of Arrow strings, avoiding Python loops over bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)

PADDING = bytes(8)


class TextBuffer(NamedTuple):
    """Concatenated byte strings followed by ``PADDING``. String ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBuffer:
        """Build a buffer from an Arrow binary or string array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets_buffer, data = texts.buffers()
        offsets = np.frombuffer(offsets_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            b"".join([memoryview(data or b"")[offsets[0] : offsets[-1]], PADDING]),
            offsets - offsets[0],
        )

    def translated(self, lookup: bytes, dtype: type = np.uint8) -> np.ndarray:
        """Map every byte of the strings through a table from :func:`build_byte_lookup`."""
        return np.frombuffer(self.data.translate(lookup), dtype, self.bounds[-1])

    def runs(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the maximal runs of the same non-zero class within each string.

        Return the run starts, the run lengths and the offsets that group the runs by string.
        """
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        nonzero_runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[nonzero_runs]
        return (
            starts,
            boundaries[nonzero_runs + 1] - starts,
            np.searchsorted(starts, self.bounds),
        )


def build_byte_lookup(func: Callable[[bytes], int]) -> bytes:
    """Build a lookup table by applying ``func`` to each of the 256 byte values."""
    return bytes(func(bytes([value])) for value in range(256))


def to_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data`` and ``offsets`` without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal ``keys``, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand consecutive group sizes into the group ID of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``max_size``. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find_sorted(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the ascending array ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def sliding_number_view(data: bytes, dtype: str = "<u8") -> np.ndarray:
    """Return a sliding-window view whose element ``i`` is the ``dtype`` value starting at byte ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finalizer."""
    values = values.astype(np.uint64, copy=False)
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty and ``data`` must be padded."""
    block_counts = (lengths + 7) >> 3
    block_offsets = 8 * ranges(0, block_counts)
    excess_bits = 8 * np.maximum(
        block_offsets + 8 - np.repeat(lengths, block_counts), 0
    )
    blocks = sliding_number_view(data)[
        np.repeat(starts, block_counts) + block_offsets
    ] << excess_bits.view(np.uint64)
    prefix_sums = np.cumsum(mix_bits(blocks + block_offsets.view(np.uint64) * GOLDEN))
    return np.diff(
        prefix_sums[counts_to_offsets(block_counts)[1:] - 1], prepend=np.uint64(0)
    )
