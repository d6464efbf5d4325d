"""Tests that self-organizing maps (SOMs) report metrics consistent with their weights and meet quality thresholds."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aislewise.plans import maps
from aislewise.sources.schemas import CONTINUOUS_FEATURES
from tests.support import brute_force
from tests.support.compare import to_pandas_by_customer, read_output_table
from tests.support.tables import read_matrix


def mean_radius(matrix):
    return np.linalg.norm(matrix - matrix.mean(axis=0), axis=1).mean()


def grid_adjacency_matrix(rows, cols):
    return (
        np.maximum(
            abs(np.subtract.outer(rows, rows)), abs(np.subtract.outer(cols, cols))
        )
        == 1
    )


@pytest.fixture(params=["small_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_trained_som_fits_data_and_preserves_topology(spark, data_dir, tmp_path):
    matrix = read_matrix(data_dir)[1]
    nodes = (
        maps.som_train_map(spark, data_dir, str(tmp_path))
        .toPandas()
        .sort_values(["node_row", "node_col"])
    )
    weights = np.stack(nodes["weights"])
    bmu_indices, errors, topographic_error = brute_force.compute_som_errors(
        matrix, weights, 12
    )

    assert_array_equal(nodes["hits"], np.bincount(bmu_indices, minlength=144))
    assert_array_equal(nodes["mean_error"].isna(), nodes["hits"] == 0)
    assert_allclose(
        (nodes["mean_error"] * nodes["hits"]).fillna(0),
        np.bincount(bmu_indices, errors, 144),
    )
    u_values = (
        brute_force.distances(weights, weights)
        * grid_adjacency_matrix(*np.divmod(np.arange(144), 12))
    ).sum(axis=1)
    assert_allclose(nodes["u_value"], u_values / u_values.max())
    assert errors.mean() <= 0.55 * mean_radius(matrix)
    assert topographic_error <= 0.15

    summary = read_output_table(tmp_path, "error_summary").iloc[0]
    assert (summary["mean_value"], summary["median_value"]) == pytest.approx(
        (errors.mean(), np.median(errors))
    )
    histogram = read_output_table(tmp_path, "error_histogram").sort_values("bin_no")
    assert_array_equal(histogram["rows"], np.histogram(errors, 40)[0])
    assert len(read_output_table(tmp_path, "component_planes")) == 144 * 22


def test_som_training_is_deterministic_for_same_seed(spark, medium_dir):
    first, second = (
        sorted(maps.som_train_map(spark, medium_dir, epochs=3).collect())
        for _ in range(2)
    )
    assert [node.weights for node in first] == [node.weights for node in second]


def test_assigns_customers_to_best_matching_unit_of_smooth_som(
    spark, data_dir, tmp_path
):
    matrix = read_matrix(data_dir, columns=CONTINUOUS_FEATURES)[1]
    assignments = to_pandas_by_customer(
        maps.som_customer_nodes(spark, data_dir, str(tmp_path))
    )
    nodes = assignments.drop_duplicates("node_no")
    weights = np.stack(nodes["node_weights"])

    assert_array_equal(
        assignments["node_no"], assignments["node_row"] * 30 + assignments["node_col"]
    )
    assert_allclose(
        assignments["distance"],
        np.linalg.norm(matrix - np.stack(assignments["node_weights"]), axis=1),
    )
    assert_allclose(
        assignments["distance"], brute_force.distances(weights, matrix).min(axis=0)
    )
    assert assignments["distance"].mean() <= 0.45 * mean_radius(matrix)
    distances = brute_force.distances(weights, weights)
    assert (
        distances[
            grid_adjacency_matrix(
                nodes["node_row"].to_numpy(), nodes["node_col"].to_numpy()
            )
        ].mean()
        <= 0.5 * distances.mean()
    )
    hits = read_output_table(tmp_path, "hit_map")["hits"]
    assert (len(hits), hits.sum()) == (900, len(matrix))


def test_error_history_matches_checkpoint_weights(spark, data_dir):
    matrix = read_matrix(data_dir)[1]
    history = sorted(maps.som_error_history(spark, data_dir).collect())
    assert [row.checkpoint_no for row in history] == list(range(13))
    for row in history:
        _, errors, topographic_error = brute_force.compute_som_errors(
            matrix, np.array(row.weights), 3
        )
        assert row[2:] == pytest.approx(
            (errors.mean(), np.median(errors), topographic_error), rel=1e-10
        )
    assert history[-1].mean_error < min(
        history[0].mean_error, 0.65 * mean_radius(matrix)
    )


def test_grid_search_ranks_distinct_soms_by_error(spark, small_dir):
    matrix = read_matrix(small_dir, columns=CONTINUOUS_FEATURES)[1]
    rows = sorted(
        maps.som_grid_search(spark, small_dir).collect(),
        key=lambda row: row.setting_rank,
    )
    weights = [np.array(row.weights) for row in rows]
    assert len({grid.round(6).tobytes() for grid in weights}) == len(rows) == 120
    assert rows == sorted(rows, key=lambda row: (*row[4:6], *row[:4]))
    for row, grid in zip(rows, weights):
        _, errors, topographic_error = brute_force.compute_som_errors(
            matrix, grid, row.grid_size
        )
        assert grid.shape == (row.grid_size**2, 20) and np.isfinite(grid).all()
        assert row[4:6] == (
            round(float(errors.mean()), 4),
            round(float(topographic_error), 4),
        )
    assert rows[0].quantization_error <= 0.45 * mean_radius(matrix)
