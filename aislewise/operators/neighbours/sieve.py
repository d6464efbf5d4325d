"""A distance prefilter that prunes most query-target pairs in a region with one narrow matrix product per leaf.

The product is a lower bound on a pair's squared distance over the columns present in both rows, minus the maximum
allowed by the query's search radius. Its factors are centred on one origin for the whole region, so each query is
preprocessed once rather than once per leaf.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from aislewise.operators.vectors.distances import COARSE_ROUNDING_TOLERANCE

# Clipping never increases the distance between two rows, and keeps squared values within float32 range.
_MAX_MAGNITUDE = 1e15
_INFINITY_SENTINEL = 1e37
_UNDERFLOW = 1e-30

# A batch of small matrix products is faster than one large product, whose operands would first be repacked.
_ROWS_PER_PRODUCT = 32
_TILE_CELLS = 1 << 17


class DistancePrefilter:
    """Query vectors preprocessed for filtering against many leaves. Fastest when sorted by :func:`get_prefilter_order`."""

    def __init__(self, queries: np.ndarray, origin: np.ndarray) -> None:
        num_queries, num_dims = queries.shape
        self._origin = origin
        # Scaling the squared norms down by this factor covers all rounding in a product of up to 3 * num_dims + 2 terms.
        self._discount = 1 - 2 * (3 * num_dims + 6) * float(np.finfo(np.float32).eps)
        values, missing, self._norms = self._centred(queries)
        self._share = (
            (1 - missing.mean(axis=1))
            * (1 + 3 * COARSE_ROUNDING_TOLERANCE)
            / self._discount
        )

        # With the most often missing columns first, most queries' factors end in zeros that the product can skip.
        self._by_gaps, prefix_lengths = _rank_missing_columns(missing)
        factors = np.hstack(
            [values, np.ones((num_queries, 2)), missing[:, self._by_gaps]],
            dtype=np.float32,
        )
        self._factors = np.ascontiguousarray(factors)
        self._terms = num_dims + 2 + prefix_lengths

    def pairs(
        self,
        query_idx: np.ndarray,
        radii: np.ndarray,
        targets: np.ndarray,
        chunk_size: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the positions in ``query_idx`` and ``targets`` of all pairs within ``radii``, plus some false positives.

        Chunks exceed ``chunk_size`` by at most one tile. All pairs for a query are in the same chunk.
        """
        values, missing, norms = self._centred(targets)
        factors = np.vstack(
            [-2 * values.T, np.ones(len(targets)), norms, -values.T[self._by_gaps] ** 2]
        )
        factors = np.ascontiguousarray(factors, np.float32)
        missing_columns = np.flatnonzero(missing.any(axis=0))
        missing_factors = -missing.T[missing_columns].astype(np.float32)
        offsets = self._norms.take(query_idx) - np.fmin(
            radii**2 * self._share.take(query_idx) + _UNDERFLOW, _INFINITY_SENTINEL
        )

        # Pad the last batch by repeating the final query. Pairs from the padding are dropped.
        num_batches = -(-len(query_idx) // _ROWS_PER_PRODUCT)
        buffered = []
        num_buffered = 0
        padded_pos = np.minimum(
            np.arange(num_batches * _ROWS_PER_PRODUCT), len(query_idx) - 1
        ).reshape(num_batches, _ROWS_PER_PRODUCT)
        query_batches = query_idx.take(padded_pos)
        offsets = offsets.take(padded_pos)
        batches_per_tile = max(1, _TILE_CELLS // (_ROWS_PER_PRODUCT * len(targets)))
        for start in range(0, num_batches, batches_per_tile):
            tile = slice(start, start + batches_per_tile)
            num_terms = self._terms.take(query_batches[tile]).max()
            left = self._factors.take(query_batches[tile], axis=0)[..., :num_terms]
            right = factors[:num_terms]
            left[..., len(self._origin)] = offsets[tile]
            if len(missing_columns):
                left = np.dstack([left, left[..., missing_columns] ** 2])
                right = np.vstack([right, missing_factors])
            buffered.append(
                _sparse_flatnonzero(left @ right <= 0)
                + start * _ROWS_PER_PRODUCT * len(targets)
            )
            num_buffered += len(buffered[-1])
            if num_buffered >= chunk_size or (
                num_buffered and tile.stop >= num_batches
            ):
                flat_idx = np.concatenate(buffered)
                buffered = []
                num_buffered = 0
                yield np.divmod(
                    flat_idx[flat_idx < len(query_idx) * len(targets)], len(targets)
                )

    def _centred(
        self, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = vectors - self._origin
        missing = np.isnan(np.clip(values, -_MAX_MAGNITUDE, _MAX_MAGNITUDE, out=values))
        values[missing] = 0.0
        return values, missing, np.einsum("ij,ij->i", values, values) * self._discount


def get_prefilter_order(queries: np.ndarray, leaves: np.ndarray) -> np.ndarray:
    """Return a sort order that groups queries by their missing columns, then by nearby leaf."""
    return np.lexsort((leaves, _rank_missing_columns(np.isnan(queries))[1]))


def _rank_missing_columns(missing: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the columns by descending missing count, and the prefix length that covers each row's missing columns."""
    columns = np.argsort(-missing.sum(axis=0), kind="stable")
    return columns, np.where(
        missing.any(axis=1), len(columns) - missing[:, columns[::-1]].argmax(axis=1), 0
    )


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute ``np.flatnonzero`` for a sparse mask by scanning eight elements at a time."""
    words = mask.reshape(-1).view(np.uint64)
    word_idx = np.flatnonzero(words != 0)
    byte_idx = np.flatnonzero(words.take(word_idx).view(bool))
    return word_idx.take(byte_idx >> 3) * 8 + (byte_idx & 7)
