"""Sufficient statistics for pairwise correlations, computed with a few matrix products per batch.

Sums of squares lose precision when the values are far from zero, so each pair shifts its values by an *origin* within
their range. Partial sums are shifted to a common origin before they are merged. A constant column sums to exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.execution import ArrowBatches
from aislewise.functions.numeric import as_vector
from aislewise.operators.vectors.points import vectors_to_matrix

GROUPS_IN_MEMORY = 256

# If variance accounts for less than this fraction of a sum of squares, the origin is too far from the values.
_MIN_VARIANCE_RATIO = 1e-3


class Moments(NamedTuple):
    """Row count, sums, sums of squares and cross products of ``x`` and ``y``, relative to their origins.

    Only rows with both values present are included. Fields are arrays with one entry per pair, or Spark columns.
    """

    origin_x: Any
    origin_y: Any
    rows: Any
    x: Any
    y: Any
    xx: Any
    yy: Any
    xy: Any

    def sums_from(self, origin_x: Any, origin_y: Any) -> tuple[Any, ...]:
        """Return the ``SUM_FIELDS`` values shifted to the given origins."""
        dx = self.origin_x - origin_x
        dy = self.origin_y - origin_y
        x = self.x + self.rows * dx
        y = self.y + self.rows * dy
        return (
            self.rows,
            x,
            y,
            self.xx + dx * (self.x + x),
            self.yy + dy * (self.y + y),
            self.xy + dx * self.y + dy * x,
        )


SUM_FIELDS = Moments._fields[2:]


def compute_pair_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``SUM_FIELDS`` for each group and column pair with at least one row containing both values.

    The ``pair`` ID for column indices ``a`` and ``b`` is ``a * len(columns) + b``.
    """
    num_columns = len(columns)
    pair_ids = np.ravel_multi_index(
        np.triu_indices(num_columns, 1), (num_columns, num_columns)
    ).astype(np.int32)

    def to_record_batches(totals: dict[tuple[pa.Scalar, ...], Moments]) -> ArrowBatches:
        for key, moments in totals.items():
            group_columns = {
                name: pa.repeat(value, len(pair_ids)) for name, value in zip(by, key)
            }
            yield pa.record_batch(
                group_columns | {"pair": pair_ids} | moments._asdict()
            ).filter(moments.rows > 0)

    def aggregate_partition(batches: ArrowBatches) -> ArrowBatches:
        totals = {}
        for batch in batches:
            matrix = vectors_to_matrix(batch["_values"], num_columns)
            for key, row_indices in _group_row_indices(batch, by):
                moments = _compute_batch_moments(matrix[row_indices])
                totals[key] = (
                    _merge_moments(totals[key], moments) if key in totals else moments
                )
                if len(totals) > GROUPS_IN_MEMORY:
                    yield from to_record_batches(totals)
                    totals = {}
        yield from to_record_batches(totals)

    moments_schema = StructType.fromDDL(
        ", ".join(["pair int", *(f"`{name}` double" for name in Moments._fields)])
    )
    vectors_df = df.select(*by, as_vector(columns).alias("_values"))
    partials_df = vectors_df.mapInArrow(
        aggregate_partition,
        StructType([*vectors_df.select(*by).schema, *moments_schema]),
    )
    # Windows stay small: each pair has about one partial aggregate per task, regardless of the row count.
    origins = [
        F.max_by(name, "rows").over(Window.partitionBy(*by, "pair"))
        for name in ("origin_x", "origin_y")
    ]
    shifted_sums = Moments(*map(F.col, Moments._fields)).sums_from(
        F.col("_x"), F.col("_y")
    )
    aligned_df = partials_df.withColumns(dict(zip(("_x", "_y"), origins)))
    return aligned_df.groupBy(*by, "pair").agg(
        *[F.sum(expr).alias(name) for expr, name in zip(shifted_sums, SUM_FIELDS)]
    )


def _group_row_indices(
    batch: pa.RecordBatch, by: Sequence[str]
) -> list[tuple[tuple[pa.Scalar, ...], np.ndarray]]:
    row_indices = np.arange(len(batch))
    if not by:
        return [((), row_indices)] if len(row_indices) else []
    indexed_table = pa.table({name: batch[name] for name in by} | {"_row": row_indices})
    groups = indexed_table.group_by(list(by), use_threads=False).aggregate(
        [("_row", "list")]
    )
    return list(
        zip(
            zip(*groups.select(by).columns),
            (indices.values.to_numpy() for indices in groups["_row_list"]),
        )
    )


def _compute_batch_moments(matrix: np.ndarray) -> Moments:
    """Compute the moments of one batch, separately recomputing pairs whose values are far from the column medians."""
    moments = _compute_median_centred_moments(matrix)
    pairs = np.column_stack(np.triu_indices(matrix.shape[1], 1))
    threshold = (1 - _MIN_VARIANCE_RATIO) * moments.rows
    for pair in np.flatnonzero(
        (moments.x**2 > threshold * moments.xx)
        | (moments.y**2 > threshold * moments.yy)
    ):
        pair_values = matrix[:, pairs[pair]]
        for field, (recomputed,) in zip(
            moments,
            _compute_median_centred_moments(
                pair_values[~np.isnan(pair_values).any(axis=1)]
            ),
        ):
            field[pair] = recomputed
    return moments


def _compute_median_centred_moments(matrix: np.ndarray) -> Moments:
    is_present, (a, b) = ~np.isnan(matrix), np.triu_indices(matrix.shape[1], 1)
    origins = np.nan_to_num(
        np.sort(matrix, axis=0)[is_present.sum(axis=0) // 2, np.arange(matrix.shape[1])]
    )
    centred = np.where(is_present, matrix - origins, 0.0)
    mask = is_present.astype(float)
    counts = mask.T @ mask
    sums = centred.T @ mask
    squares = (centred**2).T @ mask
    products = centred.T @ centred
    pair_stats = (
        counts[a, b],
        sums[a, b],
        sums[b, a],
        squares[a, b],
        squares[b, a],
        products[a, b],
    )
    return Moments(origins[a], origins[b], *pair_stats)


def _merge_moments(left: Moments, right: Moments) -> Moments:
    origins = np.where(left.rows >= right.rows, left[:2], right[:2])
    return Moments(
        *origins, *np.add(left.sums_from(*origins), right.sums_from(*origins))
    )
