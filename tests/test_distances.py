"""Test that single-precision prefiltering preserves exact results on random adversarial inputs."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from aislewise.operators.neighbours import block
from aislewise.operators.neighbours.nearest import search_block
from aislewise.operators.vectors.distances import paired_distances, iter_radius_masks
from aislewise.operators.vectors.points import matrix_to_vectors


def make_adversarial_matrix(seed):
    """Generate clusters with widely varying scales and offsets, sometimes rounded to a grid to force distance ties."""
    rng = np.random.default_rng(seed)
    num_features, clusters = rng.integers(1, 25), []
    for _ in range(rng.integers(1, 5)):
        rows = rng.normal(size=(rng.integers(1, 80), num_features))
        scale, offset = 10.0 ** rng.choice([-30, -8, 0, 0, 0, 4, 12, 30], 2)
        clusters.append(
            (rows.round() if seed % 3 == 0 else rows) * scale
            + offset * rng.integers(-1, 2, num_features)
        )
    return rng.permutation(np.vstack(clusters))


def compute_distance_matrix(matrix):
    return np.array(
        [paired_distances(np.broadcast_to(row, matrix.shape), matrix) for row in matrix]
    )


@pytest.mark.parametrize("missing", [0.0, 0.05, 0.5])
def test_nearest_neighbour_search_matches_brute_force(monkeypatch, missing):
    monkeypatch.setattr(block, "LEAF_ROWS", 24)
    for seed in range(100):
        matrix = make_adversarial_matrix(seed)
        rng = np.random.default_rng(seed)
        matrix[rng.random(matrix.shape) < missing] = np.nan
        matrix = matrix[~np.isnan(matrix).all(axis=1)]
        required_columns = rng.integers(matrix.shape[1], size=len(matrix))
        rows = pa.table(
            {
                "id": np.arange(len(matrix)),
                "vector": matrix_to_vectors(matrix),
                "column_no": required_columns,
            }
        )
        candidate_block = block.Block(rows, np.ones(matrix.shape[1]))
        result, _ = search_block(candidate_block, rows, np.full(len(matrix), np.inf), 4)

        distance_matrix = np.where(
            np.isnan(matrix[:, required_columns].T),
            np.inf,
            compute_distance_matrix(matrix),
        )
        for neighbours, distances in zip(
            result["finds"].to_pylist(), distance_matrix, strict=True
        ):
            expected_ids = [
                candidate
                for candidate in np.argsort(distances, kind="stable")[:4]
                if np.isfinite(distances[candidate])
            ]
            assert [
                neighbour["neighbour_id"] for neighbour in neighbours
            ] == expected_ids, seed


def test_radius_boundary_is_inclusive():
    for seed in range(100):
        matrix = make_adversarial_matrix(seed)
        distance_matrix = compute_distance_matrix(matrix)
        radius = np.random.default_rng(seed).choice(distance_matrix.ravel())
        assert_array_equal(
            np.vstack([mask for _, mask in iter_radius_masks(matrix, matrix, radius)]),
            distance_matrix <= radius,
        )
