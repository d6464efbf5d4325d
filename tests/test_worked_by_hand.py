"""Test reports against hand-computed results for six synthetic customers."""

from datetime import datetime, timezone

import numpy as np
import pytest

from aislewise.plans.catalog import discover_jobs
from aislewise.sources.schemas import (
    BASKETS,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    SEGMENTS,
)
from tests.support.tables import write_tables

# (customer_id, segment, value), where value is used for kids_home, meat spend, fish spend and tenure.
PEOPLE = [
    (1, "a", 1.0),
    (2, "a", 2.0),
    (3, "a", 3.0),
    (4, "a", 4.0),
    (5, "a", 20.0),
    (6, "b", 0.0),
]
DUPLICATE_INVOICE = (3, 2, "['tea']")
INVOICES = [
    (1, 1, "['tea', 'milk']"),
    (2, 3, "['rice']"),
    DUPLICATE_INVOICE,
    DUPLICATE_INVOICE,
    (1, 6, "['rice']"),
    (4, None, "[]"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    measures = ("kids_home", "lifetime_spend_meat", "lifetime_spend_fish")
    location = {"latitude": 1.5, "longitude": -0.5}
    purchased_at = datetime(2024, 1, 1, tzinfo=timezone.utc)
    tables = {
        CUSTOMERS: [
            {"customer_id": customer_id, **dict.fromkeys(measures, value), **location}
            for customer_id, _, value in PEOPLE
        ],
        CUSTOMER_FEATURES: [
            dict.fromkeys(FEATURES, 0.0) | {"customer_id": customer_id, "tenure": v}
            for customer_id, _, v in PEOPLE
        ],
        SEGMENTS: [
            {"customer_id": customer_id, "segment": segment}
            for customer_id, segment, _ in PEOPLE
        ],
        BASKETS: [
            dict(zip(BASKETS.schema.names, (*invoice, purchased_at)))
            for invoice in INVOICES
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("by_hand"), tables)
    return lambda job_name, **kwargs: discover_jobs()[job_name](
        spark, data_dir, **kwargs
    )


def test_rule_offers_recommend_unpurchased_consequent(run):
    assert run("customer_rule_offers").collect() == [
        (2, 1, "a", "milk", "tea", 1 / 3, 4 / 3)
    ]


def test_affinity_is_ratio_of_segment_support_to_overall_support(run):
    actual = sorted(run("segment_item_affinity").collect())
    assert [row[:3] for row in actual] == [
        ("a", 1, "milk"),
        ("a", 2, "tea"),
        ("a", 3, "rice"),
        ("b", 1, "rice"),
    ]
    assert [row.affinity for row in actual] == pytest.approx([1.25, 1.25, 0.625, 2.5])


def test_duplicate_invoices_are_classified_and_excluded_from_coverage(run):
    duplicates_df = run("duplicate_invoice_report").drop(
        "first_purchased_at", "last_purchased_at"
    )
    assert sorted(duplicates_df.collect()) == [
        (1, 2, 2, 2, "contested"),
        (3, 2, 1, 1, "resent"),
    ]
    coverage_df = run("segment_basket_coverage").select(
        "segment", "customers", "buyers", "baskets"
    )
    assert sorted(coverage_df.collect()) == [
        ("(none)", 0, 0, 1),
        ("a", 5, 1, 1),
        ("b", 1, 0, 0),
    ]


def test_boxplot_whiskers_exclude_outliers(run):
    stat_columns = ["q1", "median_value", "q3", "whisker_low", "whisker_high", "fliers"]
    segment_stats_df = run("segment_boxplot_stats").where(
        "segment = 'a' AND column_name = 'kids_home'"
    )
    assert segment_stats_df.select(*stat_columns).first() == (2, 3, 4, 1, 4, 1)
    cohort_stats_df = run("cohort_boxplot_stats").where("column_name = 'kids_home'")
    assert cohort_stats_df.select(*stat_columns).first() == (1.25, 2.5, 3.75, 0, 4, 1)


def test_spend_grid_and_home_map_count_customers_per_cell(run):
    assert sorted(
        row.customers for row in run("spend_pair_grid", bins=2).collect()
    ) == [1, 5]
    cells = sorted(run("segment_home_map", cells_per_degree=1).collect())
    assert cells == [(1, -1, "a", 5, 0, 5 / 6), (1, -1, "b", 1, 0, 1 / 6)]


def test_density_curve_matches_gaussian_kde(run):
    curve = (
        run("spend_density_curves")
        .where("column_name = 'lifetime_spend_meat'")
        .toPandas()
    )
    bandwidth = curve["bandwidth"][0]
    kernels = np.exp(
        -(
            (
                np.subtract.outer(curve["value"].to_numpy(), [1, 2, 3, 4, 20, 0])
                / bandwidth
            )
            ** 2
        )
        / 2
    )
    assert curve["density"].to_numpy() == pytest.approx(
        kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi), abs=1e-3
    )
