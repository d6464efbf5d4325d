"""Tests that label operators return the same results whether or not the labels are few enough to broadcast."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators import centroids, segments
from aislewise.operators.centroids import Centroids
from aislewise.operators.encoding import build_category_index, one_hot

NUM_LABELS = 70_000
FEATURES = ["x", "y"]


def make_points_df(spark, matrix, labels):
    rows = [
        (row_id, *point, label)
        for row_id, (point, label) in enumerate(zip(matrix.tolist(), labels.tolist()))
    ]
    return create_local_df(spark, rows, "id long, x double, y double, label long")


def test_category_index_and_crosstab_handle_high_cardinality(spark):
    df = spark.range(NUM_LABELS).select(
        (F.col("id") % 2).alias("parity"), (3 * F.col("id")).alias("code")
    )
    assert (
        build_category_index(df, "code", "place").filter("code = 3 * place").count()
        == NUM_LABELS
    )
    crosstab_df = segments.cross_tabulate(df, "parity", "code")
    cell_counts = (
        crosstab_df.groupBy(F.col("code") % 2 == F.col("parity"), "rows", "row_share")
        .count()
        .collect()
    )
    assert sorted(map(tuple, cell_counts)) == [
        (False, 0, 0.0, NUM_LABELS),
        (True, 1, 2 / NUM_LABELS, NUM_LABELS),
    ]


def test_one_hot_sorts_by_code_point_and_encodes_null_as_zeros(spark, either_join):
    df = create_local_df(
        spark, [("b",), ("é",), (None,), ("B",), ("b",)], "name string"
    )
    encoded = [
        tuple(row)
        for row in one_hot(df, "name", "place", "marks").orderBy("place").collect()
    ]
    assert encoded == [
        (None, None, [0, 0, 0]),
        ("B", 0, [1, 0, 0]),
        *[("b", 1, [0, 1, 0])] * 2,
        ("é", 2, [0, 0, 1]),
    ]


def test_pivot_falls_back_to_long_format_above_column_limit(spark, monkeypatch):
    cells = [("a", 1, 10), ("a", 2, 20), ("a", 3, 30)]
    df = create_local_df(spark, cells, "name string, code long, rows long")
    assert segments.pivot_to_matrix(df, "name", "code", "rows").collect() == [
        ("a", 10, 20, 30)
    ]
    monkeypatch.setattr(segments, "MAX_COLUMNS", 2)
    assert (
        sorted(segments.pivot_to_matrix(df, "name", "code", "rows").collect()) == cells
    )


def test_assigns_nearest_centroid_across_blocks(spark, either_join, monkeypatch):
    monkeypatch.setattr(centroids, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(0)
    centres, queries = (
        rng.integers(0, 15, (count, 2)).astype(float) for count in (120, 200)
    )
    model = Centroids.fit(
        make_points_df(spark, centres, 100 + np.arange(120)), "label", FEATURES
    )
    incomplete_df = create_local_df(
        spark, [(200, 1.0, None)], "id long, x double, y double"
    )
    queries_df = (
        make_points_df(spark, queries, np.arange(200))
        .drop("label")
        .union(incomplete_df)
    )
    *assigned_rows, unassigned_row = (
        model.assign(queries_df, "label").orderBy("id").collect()
    )

    distances = np.linalg.norm(queries[:, None] - centres, axis=2)
    assert [int(row.label) - 100 for row in assigned_rows] == distances.argmin(
        axis=1
    ).tolist()
    assert [row.distance for row in assigned_rows] == pytest.approx(
        distances.min(axis=1)
    )
    assert (unassigned_row.label, unassigned_row.distance) == (None, None)
