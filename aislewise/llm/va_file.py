"""A vector-approximation file (Weber, Schek and Blott, 1998) for exact inner-product search in one block of vectors."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_QUERIES_PER_BATCH = 64

# Lower bounds from a strided sample are enough to prune most vectors, which avoids sorting their bounds.
_INITIAL_SAMPLE_SLICE = slice(None, None, 16)


def downcast_integers(vectors: np.ndarray) -> np.ndarray:
    """Cast to the smallest signed integer dtype that can hold all values."""
    return vectors.astype(
        np.min_scalar_type(
            min(int(vectors.min(initial=0)), ~int(vectors.max(initial=0)))
        )
    )


class SearchResult(NamedTuple):
    """One query's top hits in descending score order, and the number of exact vectors read to verify them."""

    ids: np.ndarray
    scores: np.ndarray
    vectors_read: int


class VaFile(NamedTuple):
    """Integer ``vectors`` with a one-byte quantization cell index for each component.

    In dimension ``d``, cell ``c`` covers the range from ``marks[c, d]`` to ``marks[c + 1, d]``.
    """

    ids: np.ndarray
    marks: np.ndarray
    cells: np.ndarray
    vectors: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, bits: int) -> VaFile:
        """Quantize each dimension into ``2 ** bits`` equal-width cells, which gives a uniform error bound."""
        mins = vectors.min(axis=0)
        maxs = vectors.max(axis=0)
        widths = ((maxs - mins) >> bits) + 1
        marks = mins + np.arange((1 << bits) + 1)[:, None] * widths
        return cls(
            ids,
            marks,
            ((vectors - mins) // widths).astype(np.uint8),
            downcast_integers(vectors),
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        floors: np.ndarray | float = -np.inf,
    ) -> Iterator[SearchResult]:
        """Yield each query's top ``k`` inner products, excluding its own id and breaking ties by the smaller id.

        ``floors`` holds each query's score threshold from other VA-files; hits below it may be omitted.
        """
        dims = min(queries.shape[1], self.cells.shape[1])
        queries = queries[:, :dims]
        cells = self.cells[:, :dims]
        marks = self.marks[:, :dims].astype(float)
        max_abs_scores = np.abs(queries) @ np.abs(marks).max(axis=0)
        if max_abs_scores.max(initial=0) >= 2.0**63:
            raise OverflowError(
                "The inner products do not fit into 64 bits; use a smaller scale."
            )

        # A cell covers the integers in [mark, next mark). The margin also allows for rounding error.
        centres = np.take_along_axis(marks[:-1] + marks[1:] - 1, cells, axis=0) / 2
        margins = (
            np.abs(queries) @ (marks[1] - marks[0] - 1) / 2 + max_abs_scores * 1e-12
        )
        floors = np.broadcast_to(floors, len(queries))
        for start in range(0, len(queries), _QUERIES_PER_BATCH):
            batch = slice(start, start + _QUERIES_PER_BATCH)
            estimates = queries[batch].astype(float) @ centres.T
            sample = np.where(
                self.ids[_INITIAL_SAMPLE_SLICE] != query_ids[batch, None],
                estimates[:, _INITIAL_SAMPLE_SLICE],
                -np.inf,
            )
            thresholds = (
                np.maximum(floors[batch], _kth_highest(sample, k) - margins[batch])
                - margins[batch]
            )
            for query_idx, (estimate, threshold) in enumerate(
                zip(estimates, thresholds), start
            ):
                rows = np.flatnonzero(estimate >= threshold)
                rows = rows[self.ids[rows] != query_ids[query_idx]]
                approx_scores = estimate[rows]
                margin = margins[query_idx]
                yield self._refine(
                    queries[query_idx],
                    rows,
                    approx_scores - margin,
                    approx_scores + margin,
                    k,
                )

    def _refine(
        self,
        query: np.ndarray,
        rows: np.ndarray,
        lower: np.ndarray,
        upper: np.ndarray,
        k: int,
    ) -> SearchResult:
        """Compute exact scores in descending order of upper bound, until no remaining bound reaches the k-th score."""
        candidates = np.flatnonzero(upper >= _kth_highest(lower, k))
        candidates = candidates[np.argsort(-upper[candidates])]
        ids = self.ids[:0]
        scores = np.zeros(0, np.int64)
        num_read = 0
        while num_read < len(candidates) and (
            len(ids) < k or upper[candidates[num_read]] >= scores[-1]
        ):
            batch = rows[candidates[num_read : 2 * num_read + k]]
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self.vectors[batch, : len(query)] @ query)
            order = np.lexsort([ids, -scores])[:k]
            ids = ids[order]
            scores = scores[order]
            num_read = num_read + len(batch)
        return SearchResult(ids, scores, num_read)


def _kth_highest(values: np.ndarray, k: int) -> np.ndarray | float:
    return np.partition(values, -k)[..., -k] if values.shape[-1] >= k else -np.inf
