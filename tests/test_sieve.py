"""Test that neighbour search prefilters keep every pair within the radius and avoid most detailed screening."""

import numpy as np
import pyarrow as pa
import pytest

from aislewise.operators.neighbours import block, nearest
from aislewise.operators.vectors.points import matrix_to_vectors
from tests.test_distances import make_adversarial_matrix, compute_distance_matrix
from tests.test_search_memory import make_block


@pytest.mark.parametrize("missing", [0.0, 0.05, 0.5])
def test_prefilter_and_leaf_pruning_keep_all_pairs_within_radius(monkeypatch, missing):
    monkeypatch.setattr(block, "LEAF_ROWS", 24)
    for seed in range(100):
        matrix = make_adversarial_matrix(seed)
        rng = np.random.default_rng(seed)
        origin = matrix[0].copy()
        matrix[rng.random(matrix.shape) < missing] = np.nan
        matrix = matrix[~np.isnan(matrix).all(axis=1)]
        indices = np.arange(len(matrix))
        distances = compute_distance_matrix(matrix)
        radii, (prefilter_mask, leaf_mask) = distances[
            indices, rng.permutation(indices)
        ], np.zeros((2, *distances.shape), bool)
        for query_indices, candidate_indices in nearest.DistancePrefilter(
            matrix, origin
        ).pairs(indices, radii, matrix, 100):
            prefilter_mask[query_indices, candidate_indices] = True
        candidate_block = make_block(matrix)
        for leaf, leaf_queries in candidate_block.extents.leaves_roughly_in_reach(
            matrix, radii
        ):
            leaf_mask[np.ix_(leaf_queries, candidate_block.leaves[leaf])] = True
        assert (prefilter_mask & leaf_mask)[distances <= radii[:, None]].all(), seed


def test_search_screens_few_leaves_per_query(monkeypatch):
    monkeypatch.setattr(block, "LEAF_ROWS", 256)
    matrix = np.random.default_rng(0).normal(size=(8_200, 20))
    original_screen = nearest._screen
    screened_counts = []
    queries = matrix[:200] * [np.nan, *[1] * 19]
    candidates = matrix[200:]

    def screen_spy(leaf_queries, *args):
        screened_counts.append(len(leaf_queries))
        return original_screen(leaf_queries, *args)

    monkeypatch.setattr(nearest, "_screen", screen_spy)
    query_table = pa.table({"id": np.arange(200), "vector": matrix_to_vectors(queries)})
    actual, _ = nearest.search_block(
        make_block(candidates), query_table, np.full(200, np.inf), 5
    )
    expected = [
        np.argsort(np.nansum((candidates - query) ** 2, axis=1))[:5]
        for query in queries
    ]
    assert (
        actual["finds"].flatten().field("neighbour_id").to_pylist()
        == np.ravel(expected).tolist()
    )
    assert sum(screened_counts) < 3 * 200
