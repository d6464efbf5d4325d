"""Test that clustering jobs match exact single-machine results within their stated tolerances."""

from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aislewise.plans import clustering, segmentation, similarity
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    CONTINUOUS_FEATURES,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    HELD_OUT_FEATURES,
    SEGMENT_CATALOG,
    SEGMENTS,
)
from tests.support import brute_force
from tests.support.compare import to_pandas_by_customer, read_output_table
from tests.support.tables import read_matrix, read_rows, write_tables


@pytest.fixture(scope="module")
def ids(medium_dir):
    return read_matrix(medium_dir)[0]


@pytest.fixture(scope="module")
def matrix(medium_dir):
    return read_matrix(medium_dir)[1]


@pytest.fixture(scope="module")
def apart(matrix):
    return brute_force.distances(matrix, matrix)


@pytest.fixture(scope="module")
def exact_ward(matrix):
    cuts = brute_force.ward_cuts(matrix, [3, 4, 7, 50])
    return {
        k: brute_force.within_cluster_sum_of_squares(matrix, labels)
        for k, labels in cuts.items()
    }


@pytest.fixture(scope="module")
def labels(medium_dir, ids):
    return (
        pd.DataFrame(read_rows(medium_dir, SEGMENTS))
        .set_index("customer_id")
        .reindex(ids)
    )


def read_unseen_held_out(data_dir, ids, columns):
    held_out_ids, held_out_matrix = read_matrix(data_dir, HELD_OUT_FEATURES, columns)
    held_out_ids, first_indices = np.unique(held_out_ids, return_index=True)
    is_valid = ~np.isin(held_out_ids, ids) & ~np.isnan(
        held_out_matrix[first_indices]
    ).any(axis=1)
    return held_out_ids[is_valid], held_out_matrix[first_indices][is_valid]


def test_k_sweep_metrics_are_consistent_and_inertia_is_near_optimal(
    spark, medium_dir, matrix, apart
):
    rows = clustering.kmeans_k_sweep(spark, medium_dir).collect()
    assert [row.k for row in rows] == list(range(1, 11))
    assert_allclose(rows[0].centroids[0], matrix.mean(axis=0), atol=1e-12)
    assert rows[0].silhouette is None
    for row in rows:
        centroid_distances = brute_force.distances(np.array(row.centroids), matrix)
        nearest = centroid_distances.argmin(axis=0)
        assert row.cluster_sizes == np.bincount(nearest, minlength=row.k).tolist()
        assert row.inertia == pytest.approx(
            (centroid_distances.min(axis=0) ** 2).sum(), rel=1e-10
        )
        assert row.inertia <= 1.02 * brute_force.best_inertia(matrix, row.k, runs=20)
        if row.k > 1:
            assert row.silhouette == pytest.approx(
                brute_force.silhouettes(matrix, nearest, apart).mean(), abs=0.005
            )


def test_ward_cuts_are_nested_ordered_and_nearly_exact(
    spark, medium_dir, matrix, exact_ward
):
    cuts = to_pandas_by_customer(clustering.ward_segments(spark, medium_dir))
    for k in (7, 4, 3):
        assignments = cuts[f"cluster_{k}"].to_numpy()
        sizes = np.bincount(assignments)
        assert len(sizes) == k and sizes.min() > 0 and (np.diff(sizes) <= 0).all()
        assert (
            brute_force.within_cluster_sum_of_squares(matrix, assignments)
            <= 1.05 * exact_ward[k]
        )
    assert len(cuts[["cluster_7", "cluster_4"]].drop_duplicates()) == 7
    assert len(cuts[["cluster_4", "cluster_3"]].drop_duplicates()) == 4


def test_dendrogram_always_merges_the_closest_pair(
    spark, medium_dir, matrix, exact_ward
):
    nodes = clustering.dendrogram_merge_table(spark, medium_dir).collect()
    assert [node.node_no for node in nodes] == list(range(99))

    def compute_ward_distance(a, b):
        weight = (
            2
            * nodes[a].customers
            * nodes[b].customers
            / (nodes[a].customers + nodes[b].customers)
        )
        return np.sqrt(weight) * np.linalg.norm(
            np.subtract(nodes[a].centroid, nodes[b].centroid)
        )

    remaining = set(range(50))
    for node in nodes[50:]:
        min_distance, *children = min(
            (compute_ward_distance(a, b), a, b)
            for a in remaining
            for b in remaining
            if a < b
        )
        assert [node.left_child, node.right_child] == children
        assert node.height == pytest.approx(min_distance, rel=1e-10)
        remaining = remaining - set(children) | {node.node_no}
    assert nodes[-1].customers == len(matrix)
    assert_allclose(nodes[-1].centroid, matrix.mean(axis=0), atol=1e-12)
    within_ss = ((matrix - matrix.mean(axis=0)) ** 2).sum() - sum(
        node.height**2 for node in nodes[50:]
    ) / 2
    assert within_ss <= 1.05 * exact_ward[50]


def test_linkage_curves_match_leaf_statistics(spark, medium_dir, matrix, exact_ward):
    rows = clustering.linkage_r_squared_curves(spark, medium_dir).collect()
    sizes = np.array(rows[0].leaf_sizes)
    means = np.array(rows[0].leaf_means)
    total_ss = ((matrix - matrix.mean(axis=0)) ** 2).sum()

    def compute_between_ss(clusters):
        groups = [list(group) for group in brute_force.labels_to_sets(clusters)]
        offsets = [
            np.average(means[group], axis=0, weights=sizes[group]) - matrix.mean(axis=0)
            for group in groups
        ]
        return sum(
            sizes[group].sum() * offset @ offset
            for group, offset in zip(groups, offsets)
        )

    assert len(rows) == 24 and sizes.sum() == len(matrix)
    assert total_ss - compute_between_ss(range(len(sizes))) <= exact_ward[50]
    for row in rows:
        assert sorted(set(row.leaf_clusters)) == list(range(row.k))
        assert row.r_squared == pytest.approx(
            compute_between_ss(row.leaf_clusters) / total_ss, abs=1e-10
        )
        if row.k in (2, 6):
            assert brute_force.labels_to_sets(
                row.leaf_clusters
            ) == brute_force.linkage_cut(means, sizes, row.linkage, row.k)


@pytest.mark.parametrize("bandwidth", [4.25, 2.5])
def test_mean_shift_modes_match_brute_force(spark, medium_dir, matrix, bandwidth):
    result = to_pandas_by_customer(
        clustering.mean_shift_clusters(spark, medium_dir, bandwidth)
    )
    mode_distances = brute_force.distances(
        brute_force.mean_shift_modes(matrix, bandwidth), matrix
    )
    assert_array_equal(result["cluster_no"], mode_distances.argmin(axis=0))
    assert_allclose(result["distance"], mode_distances.min(axis=0), rtol=1e-10)


def test_bandwidth_is_within_two_percent(spark, medium_dir, apart):
    sorted_distances = np.sort(apart, axis=1)
    for row in clustering.mean_shift_bandwidth(spark, medium_dir).collect():
        assert row.neighbour_count == len(apart) * round(10 * row.quantile) // 10
        assert row.bandwidth == pytest.approx(
            sorted_distances[:, row.neighbour_count - 1].mean(), rel=0.02
        )


def test_model_comparison_scores_match_returned_labels(
    spark, medium_dir, matrix, apart, exact_ward, tmp_path
):
    result = to_pandas_by_customer(
        clustering.compare_clustering_models(spark, medium_dir, str(tmp_path))
    )
    rows_by_model = dict(list(result.groupby("model")))
    assignments = {
        name: rows["cluster_no"].to_numpy() for name, rows in rows_by_model.items()
    }
    for name, rows in rows_by_model.items():
        assert set(rows["clusters"]) == {len(set(assignments[name]) - {-1})}
        assert_allclose(
            rows["silhouette"],
            brute_force.silhouettes(matrix, assignments[name], apart).mean(),
            atol=0.005,
        )
    assert brute_force.within_cluster_sum_of_squares(
        matrix, assignments["kmeans"]
    ) <= 1.02 * brute_force.best_inertia(matrix, 5, runs=20)
    assert (
        brute_force.within_cluster_sum_of_squares(matrix, assignments["ward"])
        <= 1.05 * exact_ward[4]
    )
    assert_array_equal(assignments["dbscan"], brute_force.dbscan(matrix, 1.5, 10)[1])
    assert set(read_output_table(tmp_path, "model_comparison")["model"]) == {
        "kmeans",
        "ward",
        "dbscan",
        "mean_shift",
    }
    assert read_output_table(tmp_path, "cluster_sizes")["customers"].sum() == 4 * len(
        matrix
    )
    assert_allclose(
        read_output_table(tmp_path, "kmeans_ward_agreement")
        .groupby("kmeans")["row_share"]
        .sum(),
        1.0,
    )


def test_selects_scaler_with_highest_silhouette(spark, medium_dir, tmp_path):
    raw = read_matrix(medium_dir, CUSTOMERS, BEHAVIOUR_COLUMNS)[1]
    scaled_by_method = brute_force.scale_by_each_method(raw[~np.isnan(raw).any(axis=1)])
    result = to_pandas_by_customer(
        clustering.scaler_contest(spark, medium_dir, str(tmp_path))
    )
    for method, rows in result.groupby("scaler"):
        scaled = scaled_by_method[method]
        assignments = rows["cluster_no"].to_numpy()
        assert brute_force.within_cluster_sum_of_squares(
            scaled, assignments
        ) <= 1.02 * brute_force.best_inertia(scaled, 4, runs=10)
        assert_allclose(
            rows["silhouette"],
            brute_force.silhouettes(scaled, assignments).mean(),
            atol=0.005,
        )
    assert_array_equal(
        result["is_best"], result["silhouette"] == result["silhouette"].max()
    )
    written = read_output_table(tmp_path, "customers_scaled").sort_values("customer_id")
    assert_allclose(
        written[list(BEHAVIOUR_COLUMNS)],
        scaled_by_method[result[result["is_best"]]["scaler"].iloc[0]],
        atol=1e-9,
    )


def test_household_encodings_are_clustered_and_scored_in_separate_feature_spaces(
    spark, medium_dir
):
    raw = read_matrix(medium_dir, CUSTOMERS, BEHAVIOUR_COLUMNS)[1]
    imputed = np.where(np.isnan(raw), np.nanmedian(raw, axis=0), raw)
    trials = to_pandas_by_customer(
        clustering.household_encoding_trial(spark, medium_dir)
    ).groupby("encoding")
    for encoding, values in {
        "counts": imputed,
        "flags": np.column_stack([imputed[:, :2] != 0, imputed[:, 2:]]),
    }.items():
        rows = trials.get_group(encoding)
        scaled = brute_force.scale_by_each_method(values)["robust"]
        assignments = rows["cluster_no"].to_numpy()
        assert brute_force.within_cluster_sum_of_squares(
            scaled, assignments
        ) <= 1.02 * brute_force.best_inertia(scaled, 9, runs=10)
        assert_allclose(
            rows["silhouette"],
            brute_force.silhouettes(scaled, assignments).mean(),
            atol=0.005,
        )


def test_segmentation_assigns_customers_to_nearest_converged_centroid(
    spark, medium_dir, ids, matrix, tmp_path
):
    result = to_pandas_by_customer(
        segmentation.segment_customers(spark, medium_dir, str(tmp_path))
    )
    training, held_out = (
        result[result["origin"] == origin] for origin in ("main", "held_out")
    )
    held_out_ids, held_out_matrix = read_unseen_held_out(medium_dir, ids, FEATURES)
    means = brute_force.group_means(matrix, training["cluster_no"].to_numpy())

    assert_array_equal(held_out["customer_id"], held_out_ids)
    assert (np.diff(np.bincount(training["cluster_no"])) <= 0).all()
    assert (training["distance"] ** 2).sum() <= 1.02 * brute_force.best_inertia(
        matrix, 5, runs=20
    )
    for rows, points in ((training, matrix), (held_out, held_out_matrix)):
        assert_allclose(
            rows["distance"],
            brute_force.distances(means, points).min(axis=0),
            atol=0.005,
        )
        assert_allclose(
            rows["distance"],
            np.linalg.norm(points - means[rows["cluster_no"]], axis=1),
            atol=0.005,
        )
    segment_names = {
        row["cluster_no"]: row["segment"]
        for row in read_rows(medium_dir, SEGMENT_CATALOG)
    }
    assert_array_equal(result["segment"], result["cluster_no"].map(segment_names))

    assert len(read_output_table(tmp_path, "customer_segments")) == len(result)
    assert len(read_output_table(tmp_path, "training_segments")) == len(training)
    assert len(read_output_table(tmp_path, "segment_actions")) == 5
    assert read_output_table(tmp_path, "cluster_profile")[
        "cluster_percentage"
    ].sum() == pytest.approx(100)
    centroids = (
        read_output_table(tmp_path, "centroids")
        .sort_values("cluster_no")[list(FEATURES)]
        .to_numpy()
    )
    # Ties may round either way when rounding the means to three decimal places.
    assert (
        (centroids == (means - 1e-12).round(3))
        | (centroids == (means + 1e-12).round(3))
    ).all()


def test_segmentation_ignores_row_order_and_skips_missing_or_incomplete_held_out_table(
    spark, medium_dir, tmp_path, caplog
):
    reversed_tables = {
        table: read_rows(medium_dir, table)[::-1]
        for table in (CUSTOMER_FEATURES, SEGMENT_CATALOG)
    }
    write_tables(tmp_path, reversed_tables)
    expected = to_pandas_by_customer(
        segmentation.segment_customers(spark, medium_dir).where("origin = 'main'")
    )
    pd.testing.assert_frame_equal(
        to_pandas_by_customer(segmentation.segment_customers(spark, str(tmp_path))),
        expected,
    )
    assert "not found" in caplog.text

    incomplete_features = pd.DataFrame(read_rows(medium_dir, HELD_OUT_FEATURES)).drop(
        columns=["tenure", "hour_cos"]
    )
    incomplete_features.to_parquet(tmp_path / "held_out_features.parquet")
    assert segmentation.segment_customers(spark, str(tmp_path)).count() == len(expected)
    assert "tenure, hour_cos" in caplog.text


def test_two_level_segmentation_merges_micro_clusters_with_ward_linkage(
    spark, medium_dir, ids, tmp_path
):
    points = read_matrix(medium_dir, columns=CONTINUOUS_FEATURES)[1]
    result = to_pandas_by_customer(
        segmentation.two_level_segmentation(spark, medium_dir, str(tmp_path))
    )
    training, held_out = (
        result[result["origin"] == origin] for origin in ("main", "held_out")
    )
    flat, micro, macro = (
        training[f"{level}_cluster"].to_numpy(int)
        for level in ("flat", "micro", "macro")
    )
    for assignments, k in ((flat, 6), (micro, 20)):
        nearest = brute_force.distances(
            brute_force.group_means(points, assignments), points
        ).argmin(axis=0)
        assert (nearest == assignments).mean() >= 0.995
        assert brute_force.within_cluster_sum_of_squares(
            points, assignments
        ) <= 1.05 * brute_force.best_inertia(points, k, runs=20)

    micro_to_macro = brute_force.ward_cuts(brute_force.group_means(points, micro), [6])[
        6
    ]
    assert set(macro) == {1, 2, 3, 4, 5, 6}
    assert brute_force.labels_to_sets(macro) == brute_force.labels_to_sets(
        micro_to_macro[micro]
    )
    scores = {
        name: brute_force.silhouettes(points, assignments).mean()
        for name, assignments in (("flat", flat), ("macro", macro))
    }
    assert scores[result["better"].iloc[0]] >= max(scores.values()) - 0.005

    held_out_ids, held_out_matrix = read_unseen_held_out(
        medium_dir, ids, CONTINUOUS_FEATURES
    )
    assert_array_equal(held_out["customer_id"], held_out_ids)
    centroid_distances = brute_force.distances(
        brute_force.group_means(points, flat), held_out_matrix
    )
    assert_array_equal(held_out["flat_cluster"], centroid_distances.argmin(axis=0))
    assert held_out[["micro_cluster", "macro_cluster"]].isna().all(axis=None)
    assert len(read_output_table(tmp_path, "micro_merges")) == 39


def test_peel_off_accepts_whole_clusters_until_all_customers_are_assigned(
    spark, medium_dir, ids, matrix, tmp_path
):
    result = to_pandas_by_customer(
        segmentation.peel_off_segmentation(spark, medium_dir, str(tmp_path))
    )
    assert_array_equal(result["customer_id"], ids)
    assert_array_equal(result["out_of_town"], result["accepted_round"] == 0)
    segments_by_round = (
        result.groupby("accepted_round")["segment_no"].agg(set).to_dict()
    )
    assert segments_by_round == {0: {0}, 1: {1, 2, 3, 4}, 2: {5}, 3: {6, 7, 8}}
    for step, k in ((1, 7), (2, 5), (3, 3)):
        is_active = result["accepted_round"] >= step
        column = f"cluster_{step}"
        assert_array_equal(result[column].notna(), is_active)
        points = matrix[is_active]
        rows = result[is_active]
        exact_within_ss = brute_force.within_cluster_sum_of_squares(
            points, brute_force.ward_cuts(points, [k])[k]
        )
        assert (
            brute_force.within_cluster_sum_of_squares(points, rows[column].to_numpy())
            <= 1.05 * exact_within_ss
        )
        accepted_segments = rows["segment_no"].where(rows["accepted_round"] == step, -1)
        assert accepted_segments.groupby(rows[column]).nunique().tolist() == [1] * k
    assert len(read_output_table(tmp_path, "classified_customers")) == len(ids)
    assert len(read_output_table(tmp_path, "cluster_centroids")) == 7 + 5 + 3


def test_pca_projection_matches_svd(spark, medium_dir, matrix):
    result = to_pandas_by_customer(similarity.pca_projection(spark, medium_dir))
    centred = matrix - matrix.mean(axis=0)
    _, singular_values, axes = np.linalg.svd(centred, full_matrices=False)
    for component, axis in enumerate(axes[:2], start=1):
        assert_allclose(
            result[f"pc{component}"],
            centred @ axis * np.sign(axis[abs(axis).argmax()]),
            atol=1e-10,
        )
        assert_allclose(
            result[f"explained_{component}"],
            singular_values[component - 1] ** 2 / (singular_values**2).sum(),
        )


def test_agreement_accounts_for_every_customer_in_every_pair_of_models(
    spark, medium_dir, ids
):
    agreement = clustering.clustering_agreement(spark, medium_dir).toPandas()
    model_columns = ["model_a", "model_b"]
    assert (
        agreement.groupby(model_columns)["customers"].sum().tolist() == [len(ids)] * 3
    )
    for side in "ab":
        assert_allclose(
            agreement.groupby([*model_columns, f"cluster_{side}"])[
                f"share_of_{side}"
            ].sum(),
            1.0,
        )

    kmeans = to_pandas_by_customer(
        segmentation.segment_customers(spark, medium_dir, clusters=7).where(
            "origin = 'main'"
        )
    )
    ward = to_pandas_by_customer(clustering.ward_segments(spark, medium_dir))
    contingency = agreement[agreement["model_a"] == "kmeans_coarse"].set_index(
        ["cluster_a", "cluster_b"]
    )["customers"]
    assert contingency.to_dict() == Counter(
        zip(kmeans["cluster_no"], ward["cluster_7"])
    )


def test_region_sample_is_capped_at_100_per_segment(spark, medium_dir, labels):
    projected = to_pandas_by_customer(similarity.pca_projection(spark, medium_dir))
    region_segments = labels["segment"][
        (projected[["pc1", "pc2"]].abs() <= 1).all(axis=1).to_numpy()
    ].dropna()
    sample = to_pandas_by_customer(
        similarity.embedding_region_sample(spark, medium_dir)
    )
    assert_array_equal(sample["segment"], region_segments[sample["customer_id"]])
    assert_array_equal(
        sample["region_customers"], region_segments.value_counts()[sample["segment"]]
    )
    assert (
        sample["segment"].value_counts().to_dict()
        == region_segments.value_counts().clip(upper=100).to_dict()
    )
