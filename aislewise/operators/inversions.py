"""Inversion (discordant pair) counting between two columns in O(n log n) time."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import collect_aggregates
from aislewise.operators.columns import union_all
from aislewise.operators.ranking import with_position

CELLS_PER_TASK = 250_000


def count_discordant_pairs(cells_df: DataFrame) -> DataFrame:
    """Count the ``discordant`` row pairs per column ``pair`` from its distinct ``(x, y)`` cells and their ``weight``.

    If there are too many cells for one task, they are split into equal-sized range buckets along x and along y. Any
    two cells then share an x bucket, share only a y bucket, or can be ordered by their buckets alone. Each case is
    counted in groups of bounded size.
    """
    max_cells = (
        collect_aggregates(cells_df.groupBy("pair").count(), F.max("count"))[0] or 0
    )
    if max_cells <= CELLS_PER_TASK:
        return _count_inversions_by_group(cells_df, [])

    bucket_size = max(CELLS_PER_TASK, math.ceil(max_cells ** (2 / 3)))
    bucketed_df = with_position(
        with_position(cells_df, ["pair", "x", "y"], "column"), ["pair", "y", "x"], "row"
    )
    bucketed_df = bucketed_df.withColumns(
        {axis: F.floor(F.col(axis) / bucket_size) for axis in ("column", "row")}
    )
    bucket_groups = bucketed_df.groupBy(
        "pair", F.col("column").alias("x"), F.col("row").alias("y")
    )
    partial_counts = [
        _count_inversions_by_group(bucketed_df, ["column"]),
        _count_inversions_by_group(
            bucketed_df.withColumn("x", F.col("column")), ["row"]
        ),
        _count_inversions_by_group(
            bucket_groups.agg(F.sum("weight").alias("weight")), []
        ),
    ]
    return (
        union_all(partial_counts)
        .groupBy("pair")
        .agg(F.sum("discordant").alias("discordant"))
    )


def _count_inversions_by_group(
    cells_df: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    def count_inversions(table: pa.Table) -> pa.Table:
        inversions = _count_weighted_inversions(
            *(table[name].to_numpy() for name in ("x", "y", "weight"))
        )
        return pa.table({"pair": table["pair"][:1], "discordant": [inversions]})

    return cells_df.groupBy("pair", *group_keys).applyInArrow(
        count_inversions, "pair int, discordant long"
    )


def _count_weighted_inversions(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> int:
    """Count weighted inversions by radix sorting the ranks of y, counting each pair at its highest differing bit."""
    x_order = np.lexsort((y, x))
    rank = np.unique(y, return_inverse=True)[1][x_order]
    weight = weight[x_order]
    inversions = 0
    for bit in reversed(range(int(rank.max()).bit_length())):
        prefix = rank >> (bit + 1)
        is_bit_set = (rank >> bit) & 1
        preceding_set_weight = np.cumsum(weight * is_bit_set) - weight * is_bit_set
        preceding_set_weight -= preceding_set_weight[np.searchsorted(prefix, prefix)]
        inversions += int((weight * (1 - is_bit_set)) @ preceding_set_weight)
        radix_order = np.argsort(rank >> bit, kind="stable")
        rank = rank[radix_order]
        weight = weight[radix_order]
    return inversions
