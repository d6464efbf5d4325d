"""Test end-to-end jobs on raw tables against their individual stages and brute-force references."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aislewise.execution import create_local_df
from aislewise.operators.clustering import silhouette_rows
from aislewise.operators.clustering.silhouette_rows import estimate_silhouettes
from aislewise.operators.columns import MissingColumnsError
from aislewise.operators.segments import resolve_label_names
from aislewise.plans import (
    baskets,
    campaign,
    cluster_review,
    preparation,
    profiling,
    raw_segmentation,
    scoring,
)
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BASKETS,
    CUSTOMER_CSV_LINES,
    CUSTOMERS,
    FEATURES,
    SEGMENT_CATALOG,
    SEGMENTS,
)
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    to_pandas_by_customer,
    read_output_table,
)
from tests.support.tables import matrix_to_df, read_matrix, read_rows, write_tables


@pytest.fixture(scope="module")
def bounded_points(spark, small_dir):
    long_pdf = to_pandas_by_customer(
        preparation.prepare_bounded_features(spark, small_dir)
    )
    return long_pdf.pivot(
        index="customer_id", columns="feature", values="scaled_value"
    ).drop(columns="has_loyalty_card")


def test_campaign_chain_feeds_downstream_jobs_and_detects_changed_baskets(
    spark, small_dir, tmp_path
):
    tables = {
        table: read_rows(small_dir, table)
        for table in (CUSTOMERS, BASKETS, SEGMENT_CATALOG)
    }
    data_dir = write_tables(tmp_path / "in", tables)
    output_dir = str(tmp_path / "out")
    result = to_pandas_by_customer(
        campaign.raw_to_campaign_chain(spark, data_dir, output_dir)
    )
    (preparation_dir,), (segmentation_dir,) = (
        (tmp_path / "out" / stage).iterdir()
        for stage in ("preparation", "segmentation")
    )
    points = (
        read_output_table(preparation_dir, "customer_features")
        .sort_values("customer_id")[list(FEATURES)]
        .to_numpy()
    )
    assert (result["distance"] ** 2).sum() <= 1.05 * brute_force.best_inertia(
        points, 5, runs=20
    )
    assert_array_equal(
        result["cluster_size"], np.bincount(result["cluster_no"])[result["cluster_no"]]
    )

    rules = baskets.segment_campaign_rules(
        spark, f"{segmentation_dir}::{data_dir}"
    ).where("tier = 'loose' AND rule_rank = 1")
    assert dict(result[["segment", "lift"]].dropna().to_numpy()) == dict(
        rules.select("segment", "lift").collect()
    )
    valid_baskets = (
        pd.DataFrame(tables[BASKETS])
        .drop_duplicates("invoice_id", keep=False)
        .merge(result)
    )
    assert_array_equal(
        valid_baskets["cluster_baskets"],
        valid_baskets.groupby("cluster_no")["invoice_id"].transform("size"),
    )

    write_tables(
        data_dir, {BASKETS: tables[BASKETS][1:], CUSTOMERS: tables[CUSTOMERS][::-1]}
    )
    chain = campaign.CampaignChain(spark, data_dir, output_dir, clusters=5, seed=42)
    assert [
        chain.is_current(stage) for stage in ("preparation", "profiling", "rules")
    ] == [True, True, False]


def test_outliers_are_assigned_to_clusters_but_excluded_from_fitting(
    spark, small_dir, tmp_path, bounded_points
):
    result = to_pandas_by_customer(
        raw_segmentation.outlier_aware_segmentation(
            spark, small_dir, str(tmp_path), max_percent=50
        )
    )
    assert set(result["origin"]) >= {"main", "outlier"}
    is_inlier = result["origin"] == "main"
    is_assigned = result["origin"] != "wholesale"
    points = bounded_points.to_numpy()
    centroids = brute_force.group_means(
        points[is_inlier], result["cluster_no"][is_inlier].to_numpy(int)
    )
    assert_allclose(
        result["distance"][is_assigned],
        brute_force.distances(centroids, points[is_assigned]).min(axis=0),
        atol=0.005,
    )
    assert (
        result["distance"][is_inlier] ** 2
    ).sum() <= 1.05 * brute_force.best_inertia(points[is_inlier], 6, runs=20)
    segment_names = {
        row["cluster_no"]: row["segment"]
        for row in read_rows(small_dir, SEGMENT_CATALOG)
    }
    assert_array_equal(
        result["label"],
        result["cluster_no"].map(segment_names).where(is_assigned, "Wholesale"),
    )
    assert len(read_output_table(tmp_path, "final_labels")) == len(result)


def test_resolve_label_names_maps_only_digit_strings_in_catalog(spark):
    expected = {
        "1": "one",
        "01": "one",
        "7": "7",
        "+1": "+1",
        "1\n": "1\n",
        "Big": "Big",
        "9" * 30: "9" * 30,
    }
    catalog = create_local_df(spark, [(1, "one")], "code long, segment string")
    resolved_df = resolve_label_names(
        create_local_df(spark, zip(expected), "stored string"),
        "stored",
        catalog,
        "name",
    )
    assert dict(resolved_df.collect()) == expected


def test_household_segmentation_approximates_exact_ward_and_puts_trade_in_last_segment(
    spark, small_dir, tmp_path
):
    result = to_pandas_by_customer(
        raw_segmentation.household_ward_segmentation(spark, small_dir, str(tmp_path))
    )
    assert_array_equal(result["segment_no"] == 9, result["cohort"] == "trade")
    imputed_pdf = read_output_table(tmp_path, "households").sort_values("customer_id")[
        list(raw_segmentation.HOUSEHOLD_FEATURES)
    ]
    points = brute_force.scale_by_each_method(imputed_pdf.to_numpy())["minmax"]
    labels = result.query("segment_no < 9")["segment_no"]
    assert (
        imputed_pdf.shape[1] == 30
        and labels.nunique() == 9
        and (np.diff(np.bincount(labels)) <= 0).all()
    )
    exact_wcss = brute_force.within_cluster_sum_of_squares(
        points, brute_force.ward_cuts(points, [9])[9]
    )
    assert (
        brute_force.within_cluster_sum_of_squares(points, labels.to_numpy())
        <= 1.05 * exact_wcss
    )
    segmented_baskets = pd.DataFrame(read_rows(small_dir, BASKETS)).merge(result)
    assert_array_equal(
        segmented_baskets["segment_baskets"],
        segmented_baskets.groupby("segment_no")["invoice_id"].transform("size"),
    )


def test_cluster_review_metrics_are_consistent_with_returned_labels(
    spark, small_dir, caplog
):
    result = to_pandas_by_customer(
        cluster_review.fitted_cluster_review(spark, small_dir)
    )
    pdf = pd.DataFrame(read_matrix(small_dir)[1], columns=FEATURES)
    labels = result["cluster_no"].to_numpy()
    assert_allclose(
        result["silhouette"], brute_force.silhouettes(pdf.to_numpy(), labels), atol=1e-7
    )
    q1, q3 = (
        pdf.groupby(labels).transform("quantile", probability)
        for probability in (0.25, 0.75)
    )
    is_outlier = np.maximum(q1 - pdf, pdf - q3) > 1.5 * (q3 - q1) + 1e-9
    assert list(map(list, result["flier_features"])) == [
        list(pdf.columns[row]) for row in is_outlier.to_numpy()
    ]
    first_row = result.iloc[0]
    means = pdf[labels == labels[0]].mean().sort_index()
    assert list(first_row["top_features"]) == list(
        (-means).sort_values(kind="stable").index[:5]
    )
    assert_allclose(
        first_row["chosen_means"],
        means[["customer_age", "tenure", "total_children", "is_male"]],
    )
    assert "typical_hour" in caplog.text


def test_sampled_silhouettes_approximate_exact_values(spark):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 3000)
    matrix = rng.normal(size=(3000, 8)) + 2 * labels[:, None]
    matrix[:3] += 500
    df, columns = matrix_to_df(spark, matrix, group=labels)
    actual = (
        estimate_silhouettes(df, "id", columns, "group", members=1000)
        .toPandas()
        .sort_values("id")
    )
    assert_allclose(
        actual["silhouette"], brute_force.silhouettes(matrix, labels), atol=0.02
    )


@pytest.mark.parametrize("most_members", [100_000, 100], ids=["more_members", "exact"])
def test_small_sample_silhouettes_are_refined_to_within_tolerance(
    spark, monkeypatch, most_members
):
    monkeypatch.setattr(silhouette_rows, "MOST_MEMBERS", most_members)
    rng = np.random.default_rng(0)
    labels = np.r_[rng.integers(0, 2, 2990), [2] * 10]
    matrix = rng.normal(size=(3000, 2)) + labels[:, None]
    df, columns = matrix_to_df(spark, matrix, group=labels)
    actual = (
        estimate_silhouettes(df, "id", columns, "group", members=20)
        .toPandas()
        .sort_values("id")
    )
    assert_allclose(
        actual["silhouette"], brute_force.silhouettes(matrix, labels), atol=0.02
    )


def test_records_are_scored_using_only_the_saved_model(
    spark, small_dir, tmp_path, bounded_points
):
    model = OutputFolder(spark, str(tmp_path / "model"))
    customers = read_table(spark, small_dir, CUSTOMERS)
    initial_df = scoring.score_raw_customers(spark, small_dir, model.path)
    csv_lines_dir = write_tables(
        tmp_path / "in", {CUSTOMER_CSV_LINES: read_rows(small_dir, CUSTOMER_CSV_LINES)}
    )
    rescored_df = scoring.score_raw_customers(
        spark, csv_lines_dir, model_dir=model.path
    )
    assert_same_rows(
        rescored_df.drop("previous_segment").toArrow(),
        initial_df.drop("previous_segment").toArrow(),
    )

    segments = pd.DataFrame(read_rows(small_dir, SEGMENTS)).set_index("customer_id")[
        "segment"
    ]
    centroids = bounded_points.groupby(segments).mean()
    distances = brute_force.distances(centroids.to_numpy(), bounded_points.to_numpy())
    scored = to_pandas_by_customer(scoring.score_records(customers, model))
    assert_array_equal(scored["segment"], centroids.index[distances.argmin(axis=0)])
    assert_allclose(scored["distance"], distances.min(axis=0), atol=1e-9)
    with pytest.raises(MissingColumnsError, match="kids_home, typical_hour"):
        scoring.score_records(customers.drop("kids_home", "typical_hour"), model)


def test_value_combination_counts_match_hand_computed_values(spark, tmp_path):
    values = [
        (5, "male", 0.0),
        (3, "male", -0.0),
        (4, "Male", 0.0),
        (2, "", 1.0),
        (1, None, 1.0),
    ]
    rows = [
        dict(zip(["customer_id", "customer_gender", "kids_home"], row), teens_home=2.0)
        for row in values
    ]
    counts = profiling.value_combination_counts(
        spark, write_tables(tmp_path, {CUSTOMERS: rows})
    )
    assert counts.columns[5:] == CUSTOMERS.schema.names[1:]
    expected = [
        ("family", 2, 1, 0.25, 2),
        ("family", 3, 2, 0.5, 1),
        ("family", 4, 1, 0.25, 3),
    ]
    assert sorted(row[:5] for row in counts.collect()) == expected
