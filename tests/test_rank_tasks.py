"""Tests for rank correlation on tables too large for the session's partition count."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aislewise.operators import correlation
from aislewise.operators.ranking import with_position
from tests.support.tables import matrix_to_df


def test_spearman_handles_ties_across_bounded_partitions(spark, monkeypatch):
    rng = np.random.default_rng(0)
    partition_sizes = []
    base = rng.normal(size=30_000)
    matrix = np.column_stack(
        [base, base > -1, np.round(base + rng.normal(size=len(base)), 1)]
    )

    def spy_with_position(*args, **kwargs):
        numbered_df = with_position(*args, **kwargs)
        partition_sizes.extend(
            size
            for _, size in numbered_df.groupBy(F.spark_partition_id()).count().collect()
        )
        return numbered_df

    monkeypatch.setattr(correlation, "with_position", spy_with_position)
    monkeypatch.setattr(correlation, "MOST_RANKS_PER_TASK", 12_000, raising=False)
    df, columns = matrix_to_df(spark, matrix)
    expected = pd.DataFrame(matrix, columns=columns).corr("spearman")
    for col_a, col_b, count, coefficient in correlation.spearman(
        df.repartition(8), "id", columns
    ).collect():
        assert (count, coefficient) == (
            len(matrix),
            pytest.approx(expected[col_a][col_b], abs=1e-12),
        )
    assert max(partition_sizes) < 20_000
