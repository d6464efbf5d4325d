"""Tests for distributed random forest training against a single-machine reference."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from aislewise.operators.clustering import gini, importance
from tests.support import brute_force
from tests.support.tables import matrix_to_df


def test_importances_match_reference_when_large_nodes_use_histogram_splits(
    spark, monkeypatch
):
    monkeypatch.setattr(importance, "MOST_ROWS_PER_SUBTREE", 500)
    monkeypatch.setattr(importance, "block_count", lambda *_: 3)
    rng = np.random.default_rng(0)
    matrix = np.column_stack([rng.normal(size=(800, 2)), np.ones(800)])
    labels = np.where(rng.random(800) < 0.1, rng.integers(0, 3, 800), matrix[:, 0] > 0)
    df, columns = matrix_to_df(spark, matrix, group=labels)
    importances = importance.compute_feature_importances(
        df, "id", columns, "group", seed=0, trees=12
    )
    assert_allclose(
        list(importances.values()),
        brute_force.forest_importances(matrix, labels, 12, 1),
        atol=0.05,
    )
    assert importances["c2"] == 0 and sum(importances.values()) == pytest.approx(1.0)


@pytest.mark.parametrize("groups", [3, 500])
def test_subtree_grown_in_chunks_removes_all_impurity(monkeypatch, groups):
    monkeypatch.setattr(gini, "MOST_SLOTS", 64)
    rng = np.random.default_rng(0)
    bins = (rng.integers(0, gini.NUM_BINS, (2000, 12)) * (np.arange(12) % 2)).astype(
        np.uint8
    )
    labels = rng.integers(0, groups, 2000)
    weights = rng.integers(1, 4, 2000)
    impurity = weights.sum() - (np.bincount(labels, weights) ** 2).sum() / weights.sum()
    decreases = gini.compute_subtree_impurity_decreases(bins, labels, weights, 2, rng)
    assert decreases.sum() == pytest.approx(impurity) and not decreases[::2].any()
