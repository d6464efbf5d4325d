"""Test the side output tables written by jobs and the CLI that runs them."""

import pytest
from numpy.testing import assert_allclose

from aislewise.__main__ import main
from aislewise.plans.catalog import discover_jobs
from aislewise.sources.schemas import BASKETS, CUSTOMERS, FEATURES, MEASURE_COLUMNS
from tests.support.compare import read_output_table
from tests.support.tables import read_matrix, read_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    return (
        lambda job_name: discover_jobs()[job_name](spark, awkward_dir, str(tmp_path))
        .toArrow()
        .to_pandas()
    )


@pytest.fixture
def table(tmp_path):
    return lambda table_name: read_output_table(tmp_path, table_name)


def test_every_line_is_accepted_or_quarantined_with_its_reason(run, table):
    status_counts = run("customer_csv_ingest")["status"].value_counts().to_dict()
    assert len(table("customers")) == status_counts.pop("ok")
    assert table("quarantine")["reason"].value_counts().to_dict() == status_counts
    assert {"file_name", "line_no"} < set(table("quarantine"))


def test_every_basket_is_clean_or_quarantined(run, table, awkward_dir):
    assert len(run("basket_intake")) == len(table("clean_baskets"))
    assert len(table("clean_baskets")) + len(table("quarantine")) == len(
        read_rows(awkward_dir, BASKETS)
    )


def test_retained_and_dropped_customer_counts_reconcile(run, table, awkward_dir):
    total_customers = len(read_rows(awkward_dir, CUSTOMERS))
    assert (
        len(run("clean_customer_records")) + len(table("dropped_for_year"))
        == total_customers
    )
    assert list(table("semi_constant_columns")) == ["column_name", "top_share"]
    assert (
        len(run("prepare_cohort_features")) + table("unknown_diet")["dropped"].item()
        == total_customers
    )


def test_imputation_preserves_non_missing_values(run, table, awkward_dir):
    imputed_cells = run("knn_impute_customers")
    ids, expected = read_matrix(awkward_dir, CUSTOMERS, MEASURE_COLUMNS)
    missing_indices = ids.searchsorted(imputed_cells["customer_id"]), imputed_cells[
        "column_name"
    ].map(MEASURE_COLUMNS.index)
    expected[missing_indices] = imputed_cells["imputed_value"]
    assert_allclose(
        table("customers_filled").sort_values("customer_id")[list(MEASURE_COLUMNS)],
        expected,
    )


@pytest.mark.parametrize(
    "job, name, column",
    [
        ("prepare_robust_features", "customers_scaled", "scaled_value"),
        ("prepare_robust_features", "customers_unscaled", "filled_value"),
        ("prepare_bounded_features", "customer_features", "scaled_value"),
    ],
)
def test_prepared_tables_match_pivoted_result(run, table, job, name, column):
    pivoted = run(job).pivot(index="customer_id", columns="feature", values=column)
    assert_allclose(
        table(name).sort_values("customer_id")[pivoted.columns], pivoted, atol=1e-12
    )


def test_cohort_tables_exclude_dropped_columns(run, table):
    for cohort, report in run("low_information_columns").groupby("cohort"):
        assert set(table(f"{cohort}_customers")) == set(
            report["column_name"][~report["dropped"]]
        )


def test_located_customers_are_written_without_coordinates(run, table):
    segment_sizes = run("geo_split_segment")["segment"].value_counts().to_dict()
    assert not {"latitude", "longitude"} & set(table("customers_located"))
    assert dict(table("side_sizes").to_numpy()) == segment_sizes


def test_centroids_and_transpose_are_written_despite_name_collisions(run, table):
    num_segments = run("characterize_segments")["segment"].nunique()
    assert table("centroids").shape == (num_segments, len(MEASURE_COLUMNS) + 1)
    assert table("centroids_transposed").shape == (
        len(MEASURE_COLUMNS),
        num_segments + 1,
    )


def test_segment_assignment_is_idempotent(run, table):
    result = run("assign_unlabelled_customers").sort_values("customer_id")
    first_output = table("customer_segments").sort_values(
        "customer_id", ignore_index=True
    )
    assert first_output["segment"].tolist() == result["segment"].tolist()
    run("assign_unlabelled_customers")
    assert (
        table("customer_segments")
        .sort_values("customer_id", ignore_index=True)
        .equals(first_output)
    )


def test_republishing_overwrites_labels(run, table):
    run("publish_final_labels")
    labels = run("publish_final_labels")
    assert (
        len(table("final_labels"))
        == table("label_sizes")["customers"].sum()
        == len(labels)
    )
    assert len(table("missing_customers")) == (labels["status"] == "missing").sum()


def test_rule_jobs_write_basket_reports_and_rule_tables(run, table):
    run("segment_campaign_rules")
    assert (
        table("segment_baskets")["baskets"].min() == 0
        and table("dropped_invoices")["row_count"].min() == 2
    )
    run("rule_stability_holdout")
    assert (
        min(
            table(name)["support"].min()
            for name in ("training_itemsets", "training_rules")
        )
        >= 0.05
    )
    assert table("top_rules").groupby(["segment", "part"]).size().max() == 10


def test_cli_passes_settings_and_writes_result(spark, small_dir, tmp_path, table):
    main(["geo_split_segment", small_dir, str(tmp_path), "town=44.5,-30.2,5000"])
    assert table("result")["in_town"].equals(table("result")["distance_km"].notna())
    main(["range_violation_report", small_dir, str(tmp_path), "as_of=1900-01-01"])
    assert table("result")["column_percent"].max() > 99
    with pytest.raises(SystemExit):
        main(["customer_head_tail", small_dir, str(tmp_path), "rows=3"])
