"""Tests for neighbour search and DBSCAN over many small regions, against brute-force references."""

import numpy as np
import pytest
from numpy.testing import assert_allclose, assert_array_equal
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators import components
from aislewise.operators.clustering.dbscan import dbscan, classify_points
from aislewise.operators.imputation import impute_from_neighbours
from aislewise.operators.neighbours import block, chains, index, nearest
from aislewise.operators.neighbours.nearest import Tolerance, find_nearest_neighbours
from aislewise.plans.imputation import approx_knn_impute
from aislewise.plans.similarity import approx_nearest_customers
from aislewise.sources.schemas import CUSTOMERS, MEASURE_COLUMNS
from tests.support import brute_force
from tests.support.tables import matrix_to_df, read_matrix


def make_point_distributions():
    rng = np.random.default_rng(0)
    blobs = rng.normal(size=(900, 4)) + 6 * rng.integers(0, 2, (900, 4))
    return {
        "blobs": blobs,
        "grid_with_ties": rng.integers(0, 9, (900, 4)).astype(float),
        "a_third_identical": np.where(rng.random((900, 1)) < 1 / 3, blobs[0], blobs),
        "far_from_the_origin": np.vstack(
            [blobs[:300] + 1e9, blobs[:300], [[1e15, 0, 0, 0]]]
        ),
        "beyond_single_precision": np.vstack(
            [blobs[:200] * 1e-25, blobs[200:400] * 1e25, 1 + blobs[400:600] * 1e-9]
        ),
        "all_identical": np.ones((100, 4)),
        "three_rows": blobs[:3],
    }


@pytest.fixture(params=make_point_distributions())
def matrix(request):
    return make_point_distributions()[request.param]


@pytest.fixture(autouse=True)
def small_regions(monkeypatch):
    monkeypatch.setattr(index, "MOST_ROWS_PER_REGION", 128)
    monkeypatch.setattr(block, "LEAF_ROWS", 32)


@pytest.fixture
def crowds(monkeypatch):
    """Record the number of query rows passed to each RegionIndex.visit call."""
    original_visit = index.RegionIndex.visit
    query_counts = []

    def spy_visit(region_index, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_visit(region_index, queries_df, *args)

    monkeypatch.setattr(index.RegionIndex, "visit", spy_visit)
    return query_counts


def test_nearest_neighbours_match_brute_force(spark, matrix):
    df, columns = matrix_to_df(spark, matrix)
    result = (
        find_nearest_neighbours(df, "id", columns, 5)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    neighbours, distances = brute_force.nearest_rows(matrix, 5)
    assert_array_equal(result["neighbour_id"], neighbours.ravel())
    assert_allclose(result["distance"], distances.ravel(), rtol=1e-12)


def test_donors_match_brute_force_for_any_missing_value_pattern(spark, matrix):
    incomplete = np.where(
        np.random.default_rng(1).random(matrix.shape) < 0.25, np.nan, matrix
    )
    incomplete = np.column_stack([incomplete, np.full(len(incomplete), np.nan)])
    df, columns = matrix_to_df(spark, incomplete)
    cells = sorted(impute_from_neighbours(df, "id", columns, donors=3).collect())
    for cell, (row, column) in zip(
        cells, np.argwhere(np.isnan(incomplete)), strict=True
    ):
        donors = brute_force.donors_by_distance(incomplete, row, column)[0][:3]
        observed = (
            incomplete[donors, column]
            if len(donors)
            else incomplete[~np.isnan(incomplete[:, column]), column]
        )
        assert cell[:3] == (row, columns[column], sorted(donors))
        assert cell.imputed_value == (
            pytest.approx(observed.mean()) if len(observed) else None
        )


def test_zero_distance_donors_get_all_weight(spark):
    df, columns = matrix_to_df(
        spark, np.array([[0, np.nan], [0, 10], [0, 20], [3, 60], [4, np.nan]])
    )
    imputed_df = impute_from_neighbours(
        df, "id", columns, donors=3, weigh_by_distance=True
    )
    assert {
        cell.id: cell.imputed_value for cell in imputed_df.collect()
    } == pytest.approx({0: 15.0, 4: 45.0})


def test_dbscan_matches_brute_force_including_radius_boundary(spark, matrix):
    df, columns = matrix_to_df(spark, matrix)
    kinds, clusters = brute_force.dbscan(matrix, 2.0, 14)
    result = dbscan(df, "id", columns, 2.0, 14).toPandas().sort_values("id")
    assert_array_equal(result["point_kind"], kinds)
    assert_array_equal(result["cluster_no"], clusters)
    assert_array_equal(
        classify_points(df, "id", columns, 2.0, 14)
        .toPandas()
        .sort_values("id")["point_kind"],
        kinds,
    )


def test_dbscan_merges_chain_across_regions_into_one_cluster(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 20)
    line_points = (
        np.random.default_rng(0)
        .permutation(np.r_[0:1500, 1502:2000])[:, None]
        .astype(float)
    )
    df, columns = matrix_to_df(spark, line_points)
    result = dbscan(df, "id", columns, 1.0, 3).toPandas().sort_values("id")
    assert_array_equal(result["cluster_no"], brute_force.dbscan(line_points, 1.0, 3)[1])
    assert result["cluster_no"].nunique() == 2


@pytest.mark.parametrize("most_leaves", [16_384, 3])
def test_probe_pass_preserves_connectivity_of_many_small_clusters(
    spark, monkeypatch, most_leaves
):
    monkeypatch.setattr(chains, "REGIONS_WITHOUT_SCOUTS", 0)
    monkeypatch.setattr(index, "MOST_LEAVES", most_leaves)
    points = np.random.default_rng(0).random((1500, 2)) * 33
    df, columns = matrix_to_df(spark, points)
    result = dbscan(df, "id", columns, 1.0, 2).toPandas().sort_values("id")
    assert_array_equal(result["cluster_no"], brute_force.dbscan(points, 1.0, 2)[1])


def test_probe_pass_alone_connects_dense_cluster_across_regions(
    spark, monkeypatch, crowds
):
    monkeypatch.setattr(chains, "REGIONS_WITHOUT_SCOUTS", 0)
    df, columns = matrix_to_df(spark, np.random.default_rng(0).random((1200, 3)))
    components_df = chains.find_radius_components(
        index.RegionIndex.build(df, "id", columns, copies=1), 1.0, "group"
    )
    assert components_df.groupBy("group").count().collect() == [(0, 1200)]
    assert 0 < crowds[0] < 1200 and crowds[1] == 0


def test_connected_components_handles_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_PER_TASK", 10)
    chain = [(node, node + 1) for node in range(99)]
    star = [(100, node) for node in range(101, 200)]
    result_df = components.connected_components(
        create_local_df(spark, [*chain, *star, (200, 201)], "left long, right long")
    )
    groups = brute_force.labels_to_sets(
        [row.component for row in sorted(result_df.collect())]
    )
    assert groups == {
        frozenset(range(100)),
        frozenset(range(100, 200)),
        frozenset([200, 201]),
    }


def test_radius_search_prunes_most_regions(spark, monkeypatch):
    monkeypatch.setattr(index, "MOST_ROWS_PER_REGION", 32)
    df, columns = matrix_to_df(spark, make_point_distributions()["blobs"])
    extents = index.RegionIndex.build(df, "id", columns, copies=1).extents
    query_count = sum(
        len(rows)
        for _, rows in extents.leaves_in_reach(
            make_point_distributions()["blobs"], np.full(900, 1.0)
        )
    )
    assert query_count < 0.15 * 900 * len(extents.filled_leaves())


def test_regions_stay_bounded_and_results_exact_at_leaf_limit(spark, monkeypatch):
    monkeypatch.setattr(index, "MOST_LEAVES", 2)
    matrix = make_point_distributions()["grid_with_ties"]
    df, columns = matrix_to_df(spark, matrix)
    region_index = index.RegionIndex.build(df, "id", columns, copies=6)
    assert region_index.regions_per_leaf == 4
    assert (
        max(
            row["count"]
            for row in region_index.members.groupBy("region").count().collect()
        )
        < 1.25 * 128
    )
    result = (
        find_nearest_neighbours(df, "id", columns, 5)
        .toPandas()
        .sort_values(["id", "neighbour_rank"])
    )
    assert_array_equal(
        result["neighbour_id"], brute_force.nearest_rows(matrix, 5)[0].ravel()
    )
    clusters = (
        dbscan(df, "id", columns, 2.0, 14).toPandas().sort_values("id")["cluster_no"]
    )
    assert_array_equal(clusters, brute_force.dbscan(matrix, 2.0, 14)[1])


def test_region_index_splits_skewed_queries_and_handles_empty_region(spark):
    df, columns = matrix_to_df(spark, make_point_distributions()["blobs"])
    region_index = index.RegionIndex.build(df, "id", columns, copies=1)
    hot_region, region_size = region_index.members.groupBy("region").count().first()
    queries_df = region_index.members.withColumn(
        "region", F.when(F.col("id") > 0, hot_region).otherwise(-1).cast("long")
    )

    def count_rows(region_block, queries):
        return {"hosts": [len(region_block.ids)], "guests": [len(queries)]}

    empty_region, *splits = sorted(
        region_index.visit(queries_df, count_rows, "hosts long, guests long").collect()
    )
    assert empty_region == (0, 1) and sum(split.guests for split in splits) == 899
    assert all(
        split.hosts == region_size and split.guests < 1.25 * 128 for split in splits
    )


def test_two_pass_search_finds_same_donors_with_fewer_queries(
    spark, monkeypatch, crowds
):
    blobs = make_point_distributions()["blobs"]
    df, columns = matrix_to_df(
        spark,
        np.where(np.random.default_rng(1).random(blobs.shape) < 0.25, np.nan, blobs),
    )

    def find_donors(max_single_pass_regions):
        monkeypatch.setattr(nearest, "REGIONS_IN_ONE_WAVE", max_single_pass_regions)
        return sorted(nearest.find_nearest_donors(df, "id", columns, 3).collect())

    assert find_donors(1_000) == find_donors(0)
    _, single_pass_count, _, *two_pass_counts = crowds
    assert len(two_pass_counts) == 2 and sum(two_pass_counts) < single_pass_count


@pytest.mark.parametrize("most_leaves, regions_in_one_wave", [(16_384, 0), (3, 1_000)])
def test_grouping_missing_cells_finds_same_donors(
    spark, monkeypatch, crowds, most_leaves, regions_in_one_wave
):
    monkeypatch.setattr(index, "MOST_LEAVES", most_leaves)
    monkeypatch.setattr(nearest, "REGIONS_IN_ONE_WAVE", regions_in_one_wave)
    blobs = make_point_distributions()["blobs"]
    df, columns = matrix_to_df(
        spark,
        np.where(np.random.default_rng(1).random(blobs.shape) < 0.4, np.nan, blobs),
    )

    def run_search(max_ungrouped_regions):
        monkeypatch.setattr(nearest, "REGIONS_WITHOUT_GATHERING", max_ungrouped_regions)
        crowds.clear()
        return sorted(nearest.find_nearest_donors(df, "id", columns, 3).collect()), sum(
            crowds[1:]
        )

    (ungrouped_donors, ungrouped_query_count), (grouped_donors, grouped_query_count) = (
        run_search(1_000),
        run_search(0),
    )
    assert (
        grouped_donors == ungrouped_donors
        and grouped_query_count < 0.8 * ungrouped_query_count
    )


def test_query_count_scales_with_target_recall(spark, crowds):
    points = np.random.default_rng(0).normal(size=(1200, 12))
    (df, columns), kth_distances = (
        matrix_to_df(spark, points),
        brute_force.nearest_rows(points, 5)[1][:, -1],
    )
    for recall in (0.6, 0.97):
        result = find_nearest_neighbours(
            df, "id", columns, 5, Tolerance(recall)
        ).toPandas()
        assert (
            len(result) == 5 * len(points)
            and (result["distance"] <= kth_distances[result["id"]] + 1e-12).mean()
            >= recall
        )
    exact_count, low_recall_count, _, high_recall_count = crowds
    assert low_recall_count < high_recall_count < exact_count


def test_approximate_search_returns_k_neighbours_for_every_row(spark):
    df, columns = matrix_to_df(spark, make_point_distributions()["blobs"][:300])
    result_df = find_nearest_neighbours(df, "id", columns, 150, Tolerance(0.1))
    assert result_df.select("id", "neighbour_id").distinct().count() == 300 * 150


def test_approximate_neighbours_have_high_recall(spark, medium_dir):
    ids, features = read_matrix(medium_dir)
    result = (
        approx_nearest_customers(spark, medium_dir)
        .toPandas()
        .sort_values(["customer_id", "neighbour_rank"])
    )
    queries, neighbours = (
        features[np.searchsorted(ids, result[name])]
        for name in ("customer_id", "neighbour_id")
    )
    assert_allclose(result["distance"], np.linalg.norm(queries - neighbours, axis=1))
    assert not result.duplicated(["customer_id", "neighbour_id"]).any()
    kth_distances = brute_force.nearest_rows(features, 5)[1][:, -1:]
    assert (
        result["distance"].to_numpy().reshape(-1, 5) <= kth_distances + 1e-12
    ).mean() >= 0.95


def test_approximate_donors_are_within_distance_tolerance(spark, medium_dir):
    ids, raw = read_matrix(medium_dir, CUSTOMERS, MEASURE_COLUMNS)
    standardized = raw / np.nanstd(raw, axis=0)
    within_tolerance = []
    for cell in approx_knn_impute(spark, medium_dir).collect():
        row = np.searchsorted(ids, cell.customer_id)
        column = MEASURE_COLUMNS.index(cell.column_name)
        donors, distances = brute_force.donors_by_distance(standardized, row, column)
        is_selected = np.isin(ids[donors], cell.donor_ids)
        assert is_selected.sum() == len(cell.donor_ids) == min(5, len(donors))
        assert cell.imputed_value == pytest.approx(
            np.nanmean(raw[donors[is_selected] if len(donors) else ..., column])
        )
        within_tolerance.append(
            not len(donors) or distances[is_selected].max() <= 1.25 * distances[4]
        )
    assert (
        len(within_tolerance) == np.isnan(raw).sum()
        and np.mean(within_tolerance) >= 0.99
    )
