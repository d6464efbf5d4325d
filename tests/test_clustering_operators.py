"""Test clustering operators on handcrafted and adversarial inputs."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.errors import PythonException

from aislewise.operators.centroids import Centroids
from aislewise.operators.clustering import mean_shift as peaks
from aislewise.operators.clustering import silhouette
from aislewise.operators.clustering.hierarchy import build_hierarchy
from aislewise.operators.clustering.importance import compute_feature_importances
from aislewise.operators.clustering.kmeans import fit_kmeans, inertia
from aislewise.operators.clustering.mean_shift import estimate_bandwidths, mean_shift
from aislewise.operators.clustering.partition import fit_micro_clusters
from aislewise.operators.clustering.pca import fit_principal_axes
from aislewise.operators.clustering.peel_off import PeelOffStep, peel_off
from aislewise.operators.clustering.som import (
    MapSettings,
    compute_map_errors,
    train_maps,
)
from aislewise.operators.vectors import points as point_sets
from aislewise.operators.vectors.distances import nearest_centres
from aislewise.operators.vectors.points import PointSet
from tests.support import brute_force
from tests.support.tables import matrix_to_df


def make_point_set(spark, matrix):
    df, columns = matrix_to_df(spark, matrix)
    return PointSet.of(df, "id", columns)


@pytest.fixture(scope="module")
def lopsided():
    """Return skewed data with two broad clusters, a third of the rows identical, and three extreme outliers."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 3)) + 8 * rng.integers(0, 2, (4500, 1))
    matrix[::3] = -6.0
    matrix[[1, 2, 4]] += 1e4
    return matrix


def test_tree_aggregation_merges_task_results(spark, lopsided, monkeypatch):
    monkeypatch.setattr(point_sets, "MOST_ROWS_PER_TASK", 400)
    monkeypatch.setattr(point_sets, "RESULTS_PER_MERGE", 3)
    with make_point_set(spark, lopsided) as points:
        assert points.tasks == 12
        assert_allclose(
            points.aggregate(lambda batch: batch.matrix.sum(axis=0)),
            lopsided.sum(axis=0),
        )
        assert_allclose(
            fit_principal_axes(points).variances,
            np.linalg.eigvalsh(np.cov(lopsided.T, ddof=0))[::-1],
        )


def test_micro_clusters_are_unchanged_after_cache_eviction(spark, lopsided):
    with make_point_set(spark, lopsided) as points:
        baseline = fit_micro_clusters(points, seed=1)
        points.packed.unpersist(blocking=True)
        assert_array_equal(fit_micro_clusters(points, seed=1).means, baseline.means)


def test_missing_feature_value_raises(spark):
    with make_point_set(spark, np.array([[1.0], [np.nan]])) as points, pytest.raises(
        PythonException, match="filled"
    ):
        fit_principal_axes(points)


def test_nearest_centres_breaks_ties_by_index_far_from_origin():
    centres = 1e9 + np.array(
        [[5.0, 5.0], [0.0, 2.0], [2.0, 0.0], [0.0, 0.0], [-1e9, 0.0]]
    )
    assert nearest_centres(1e9 + np.array([[1.0, 1.0]]), centres, 3).tolist() == [
        [1, 2, 3]
    ]


def test_nearest_named_centroid_breaks_ties_by_name(spark):
    training_df, columns = matrix_to_df(
        spark, np.array([[0.0], [2.0], [9.0]]), name=["b", "a", None]
    )
    unlabelled_df, _ = matrix_to_df(spark, np.array([[1.0], [-1.0], [np.nan]]))
    assigned_df = Centroids.fit(training_df, "name", columns).assign(
        unlabelled_df, "name"
    )
    assert [row[2:] for row in assigned_df.collect()] == [
        ("a", 1.0),
        ("b", 1.0),
        (None, None),
    ]


def test_small_outlier_group_forms_its_own_cluster(spark, lopsided):
    with make_point_set(spark, lopsided) as points:
        (kmeans,) = fit_kmeans(points, [4], seed=0)
        ward = build_hierarchy(fit_micro_clusters(points, seed=0)).cut(4)
    for model in (kmeans.by_size(), ward.by_size()):
        assert model.sizes[-1] == 3 and model.first_ids[-1] == 1
        assert model.scatter.sum() == pytest.approx(
            brute_force.within_cluster_sum_of_squares(lopsided, model.labels(lopsided))
        )


def test_clusters_of_equal_size_are_numbered_by_their_smallest_id(spark):
    matrix = np.array([[9.0], [0.0], [5.0], [5.0], [0.0], [9.0]])
    with make_point_set(spark, matrix) as points:
        assert fit_kmeans(points, [3], seed=0)[0].by_size().labels(matrix).tolist() == [
            0,
            1,
            2,
            2,
            1,
            0,
        ]


def test_identical_rows_form_one_cluster_for_every_method(spark):
    with make_point_set(spark, np.full((50, 2), 0.1)) as points:
        (model,) = fit_kmeans(points, [3], seed=0)
        assert (model.sizes.tolist(), inertia(model)) == ([50], 0.0)
        assert silhouette.score_partitions(points, [model], seed=0) == [None]
        assert estimate_bandwidths(points, [0.2], seed=0) == [0.0]
        assert mean_shift(points, 0.0).sizes.tolist() == [50]
        assert fit_principal_axes(points).explained(0) is None
        assert (
            compute_map_errors(
                points, train_maps(points, [MapSettings(2, 2, 1.0)], 2, 0)
            )[0].quantization
            < 1e-12
        )


def test_bandwidth_is_robust_to_duplicates_and_outliers(spark, lopsided):
    sorted_distances = np.sort(brute_force.distances(lopsided, lopsided), axis=1)
    with make_point_set(spark, lopsided) as points:
        for seed in range(3):
            bandwidths = estimate_bandwidths(points, [0.2, 0.3], seed)
            assert_allclose(
                bandwidths, sorted_distances[:, [899, 1349]].mean(axis=0), rtol=0.03
            )


def test_bandwidth_sample_grows_until_tolerance_is_met(spark, lopsided):
    exact = np.sort(brute_force.distances(lopsided, lopsided), axis=1)[:, 899].mean()
    with make_point_set(spark, lopsided) as points:
        assert estimate_bandwidths(points, [0.2], 0, tolerance=0.005, anchors=32) == [
            pytest.approx(exact, rel=0.005)
        ]


def test_region_partitioned_mean_shift_matches_brute_force(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(peaks, "SEEDS_PER_PASS", 20)
    with make_point_set(spark, lopsided) as points:
        assert_allclose(
            mean_shift(points, 3.0).centres, brute_force.mean_shift_modes(lopsided, 3.0)
        )


def test_mean_shift_raises_when_no_seed_has_points_within_bandwidth(spark):
    matrix = np.repeat([[0.4], [0.42], [5.4]], 20, axis=1)
    with make_point_set(spark, matrix) as points, pytest.raises(
        ValueError, match="bandwidth must be larger"
    ):
        mean_shift(points, 1.0)


def test_seeded_models_are_independent_of_parallelism_and_partitioning(
    spark, lopsided, monkeypatch
):
    monkeypatch.setattr(point_sets, "MOST_ROWS_PER_TASK", 1000)
    monkeypatch.setattr(point_sets, "RESULTS_PER_MERGE", 3)
    df, columns = matrix_to_df(spark, lopsided, group=lopsided[:, 0] > lopsided[:, 1])

    def fit_models(parallelism):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", parallelism)
        repartitioned_df = df.repartition(parallelism)
        with PointSet.of(repartitioned_df, "id", columns) as points:
            (som,), (kmeans,) = train_maps(
                points, [MapSettings(4, 4, 1.0)], 2, 0
            ), fit_kmeans(points, [4], 0)
        importances = compute_feature_importances(
            repartitioned_df, "id", columns, "group", seed=0, trees=2
        )
        return som.weights.tolist(), kmeans.centres.tolist(), importances

    assert fit_models(1) == fit_models(7)


def test_silhouette_estimate_grows_sample_and_supports_any_number_of_groups(
    spark, lopsided, monkeypatch
):
    labels = np.where(
        lopsided[:, 0] == -6, -1, np.floor(lopsided[:, 0] * 3) % 40
    ).astype(int)
    df, columns = matrix_to_df(spark, lopsided, group=labels)
    exact = brute_force.silhouettes(lopsided, labels).mean()
    expected = (len(labels), len(set(labels) - {-1}), pytest.approx(exact, abs=0.002))
    monkeypatch.setattr(silhouette, "ANCHORS", 300)
    assert (
        silhouette.score_labeling(
            df, "id", columns, "group", 0, noise=-1, tolerance=0.002
        )
        == expected
    )
    monkeypatch.setattr(silhouette, "GROUPS_IN_MEMORY", 10)
    assert (
        silhouette.score_labeling(
            df, "id", columns, "group", 0, noise=-1, tolerance=0.002
        )
        == expected
    )


def test_feature_importance_is_zero_for_constant_features_or_single_class(spark):
    signal, noise = np.random.default_rng(0).normal(size=(2, 300))
    df, columns = matrix_to_df(
        spark,
        np.column_stack([signal, noise, np.ones(300), np.ones(300)]),
        group=signal > 0,
    )
    importances = compute_feature_importances(
        df, "id", columns, "group", seed=0, trees=10
    )
    assert importances["c0"] > 0.6 and importances["c2"] == importances["c3"] == 0
    assert importances == compute_feature_importances(
        df.repartition(3), "id", columns, "group", seed=0, trees=10
    )
    assert set(
        compute_feature_importances(
            df.filter("group"), "id", columns, "group", seed=0
        ).values()
    ) == {0.0}


def test_feature_importances_on_noisy_labels_approximate_fully_grown_trees(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(800, 4))
    labels = np.where(
        rng.random(800) < 0.25, rng.integers(0, 3, 800), (matrix[:, :2] > 0).sum(axis=1)
    )
    df, columns = matrix_to_df(spark, matrix, group=labels)
    importances = compute_feature_importances(
        df, "id", columns, "group", seed=0, trees=20
    )
    assert_allclose(
        list(importances.values()),
        brute_force.forest_importances(matrix, labels, 20, 2),
        atol=0.05,
    )


def test_peel_off_requires_last_step_to_accept_all_clusters(spark):
    with pytest.raises(ValueError, match="last step"):
        peel_off(
            spark.range(3),
            "id",
            ["id"],
            [PeelOffStep("ward", clusters=3, accept=2)],
            seed=0,
        )
