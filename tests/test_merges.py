"""Tests for merging partial results in PointSet aggregations."""

import numpy as np

from aislewise.operators.vectors.points import PointSet
from tests.support.tables import matrix_to_df


def test_large_results_use_binary_tree_reduction(spark):
    df, columns = matrix_to_df(spark, np.arange(8000.0)[:, None])

    def merge(left, right):
        return left[0] + right[0], max(left[1], right[1]) + 1

    with PointSet.of(df, "id", columns) as points:
        row_count, depth = points.aggregate(
            lambda batch: (len(batch.ids), 0), merge, result_bytes=32 << 20
        )
    assert (points.tasks, row_count, depth) == (8, 8000, 3)
