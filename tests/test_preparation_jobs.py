"""Tests against pandas for the preparation, outlier and profiling jobs that have no SQL equivalent."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose, assert_array_equal

from aislewise.plans import features, outliers, preparation, profiling
from aislewise.plans.settings import COUNT_CAPS
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    CUSTOMERS,
    FEATURES,
    NUMERIC_COLUMNS,
)
from tests.support import brute_force
from tests.support.compare import to_pandas_by_customer, read_output_table
from tests.support.tables import read_rows, write_file


@pytest.fixture(scope="module")
def customers(medium_dir):
    return pd.DataFrame(read_rows(medium_dir, CUSTOMERS)).sort_values(
        "customer_id", ignore_index=True
    )


def fences(values, multiplier):
    q1 = values.quantile(0.25)
    q3 = values.quantile(0.75)
    return q1 - multiplier * (q3 - q1), q3 + multiplier * (q3 - q1)


def expected_model_features(clean_df):
    measures = clean_df.drop(columns=["customer_id", *preparation.UNSCALED_FEATURES])
    raw = measures.to_numpy(copy=True)
    standardized = (measures / measures.std(ddof=0)).to_numpy()
    for row, column in np.argwhere(np.isnan(raw)):
        donors = brute_force.donors_by_distance(standardized, row, column)[0][:5]
        clean_df.loc[row, measures.columns[column]] = raw[donors, column].mean()

    count_cols = ["distinct_stores_visited", "lifetime_total_distinct_products"]
    clean_df[count_cols] = clean_df[count_cols].round()
    technology_spend = clean_df.pop("lifetime_spend_electronics") + clean_df.pop(
        "lifetime_spend_videogames"
    )
    clean_df["lifetime_spend_technology"] = technology_spend
    spend_cols = [name for name in clean_df if name.startswith("lifetime_spend_")]
    for name in [*spend_cols, "customer_age", *count_cols]:
        clean_df[name] = clean_df[name].clip(*fences(clean_df[name], 3))
    total = clean_df[spend_cols].sum(axis=1)
    shares = {
        name.replace("lifetime", "pct"): (clean_df[name] / total).where(total > 0, 0.0)
        for name in spend_cols
    }
    tenure = 2025 - clean_df["year_first_transaction"]
    children = clean_df["kids_home"] + clean_df["teens_home"]
    return clean_df.assign(
        **shares, total_spend=total, tenure=tenure, total_children=children
    )[list(FEATURES)]


def test_clustering_features_are_imputed_capped_and_scaled_with_best_scaler(
    spark, medium_dir, tmp_path
):
    expected = expected_model_features(
        to_pandas_by_customer(features.clean_customer_records(spark, medium_dir))
    )
    result = to_pandas_by_customer(
        preparation.prepare_clustering_features(spark, medium_dir, str(tmp_path))
    )
    wide_df = result.pivot(index="customer_id", columns="feature")
    assert_allclose(wide_df["raw_value"][list(FEATURES)], expected, atol=1e-9)

    (best_scaler,) = set(result["scaler"])
    scaled_cols = [
        name for name in FEATURES if name not in preparation.UNSCALED_FEATURES
    ]
    expected[scaled_cols] = brute_force.scale_by_each_method(
        expected[scaled_cols].to_numpy()
    )[best_scaler]
    assert_allclose(wide_df["scaled_value"][list(FEATURES)], expected, atol=1e-9)
    exported = read_output_table(tmp_path, "customer_features").sort_values(
        "customer_id"
    )
    # The export feeds the clustering jobs, so missing gender values are mean-imputed.
    imputed = np.where(np.isnan(expected), np.nanmean(expected, axis=0), expected)
    assert_allclose(exported[list(FEATURES)], imputed, atol=1e-9)
    assert (
        read_output_table(tmp_path, "scaler_silhouettes")
        .set_index("scaler")["silhouette"]
        .idxmax()
        == best_scaler
    )
    assert (
        len(read_output_table(tmp_path, "correlated_features"))
        == (np.triu(expected.corr().abs(), 1) > 0.7).sum()
    )
    issue_cols = set(read_output_table(tmp_path, "imputation_issues")["column_name"])
    assert "lifetime_spend_electronics" in issue_cols and "longitude" not in issue_cols


def test_sequential_filter_recomputes_quartiles_at_each_step(
    spark, medium_dir, customers, tmp_path
):
    all_steps = outliers.iqr_sequential_filter(
        spark, medium_dir, str(tmp_path)
    ).collect()
    for strictness, multiplier in outliers.IQR_MULTIPLIERS.items():
        inliers = customers
        steps = sorted(row for row in all_steps if row.strictness == strictness)
        for step, name in zip(steps, BEHAVIOUR_COLUMNS, strict=True):
            quartiles = (
                inliers[name].quantile([0.25, 0.75]).tolist()
                if inliers[name].count()
                else [None, None]
            )
            inliers = inliers[
                inliers[name].between(
                    *fences(inliers[name], multiplier), inclusive="neither"
                )
            ]
            retained_percent = round(100 * len(inliers) / len(customers), 2)
            assert list(step[2:]) == pytest.approx(
                [name, *quartiles, len(inliers), retained_percent]
            )
        assert set(
            read_output_table(tmp_path, f"{strictness}_survivors")["customer_id"]
        ) == set(inliers["customer_id"])


def test_consensus_outlier_requires_all_three_flags(
    spark, medium_dir, customers, tmp_path
):
    values = pd.DataFrame(
        {
            name: customers[name].clip(upper=COUNT_CAPS.get(name))
            for name in BEHAVIOUR_COLUMNS
        }
    )
    complete = values.dropna()
    result = to_pandas_by_customer(
        outliers.consensus_outlier_split(spark, medium_dir, str(tmp_path))
    )
    lower_bound, upper_bound = fences(values, 1.75)
    assert_array_equal(
        result["iqr_flag"],
        ((values < lower_bound) | (values > upper_bound)).any(axis=1),
    )

    standardized = brute_force.scale_by_each_method(complete.to_numpy())["standard"]
    scored = result.loc[complete.index]
    assert_array_equal(
        scored["density_flag"], brute_force.dbscan(standardized, 0.75, 18)[0] == "noise"
    )
    assert_array_equal(
        scored["map_flag"], scored["map_error"] > scored["map_error"].quantile(0.9)
    )
    assert (
        scored["map_error"].mean() <= 0.55 * np.linalg.norm(standardized, axis=1).mean()
    )
    unscored = result.drop(complete.index)
    assert unscored["map_error"].isna().all() and not unscored[
        ["density_flag", "map_flag"]
    ].any(axis=None)

    assert_array_equal(
        result["is_outlier"],
        result[["iqr_flag", "density_flag", "map_flag"]].all(axis=1),
    )
    assert set(result["aborted"]) == {result["is_outlier"].mean() > 0.05}
    flag_counts = read_output_table(tmp_path, "flag_counts").set_index("test")[
        "customers"
    ]
    assert flag_counts.to_dict() == result[flag_counts.index].sum().to_dict()


@pytest.mark.parametrize("max_percent, aborted", [(50.0, False), (0.1, True)])
def test_outlier_split_is_written_unless_max_percent_is_exceeded(
    spark, small_dir, tmp_path, max_percent, aborted
):
    result = to_pandas_by_customer(
        outliers.consensus_outlier_split(spark, small_dir, str(tmp_path), max_percent)
    )
    assert set(result["aborted"]) == {aborted}
    if aborted:
        assert (
            not (tmp_path / "inliers").exists() and not (tmp_path / "outliers").exists()
        )
    else:
        for name, mask in (
            ("inliers", ~result["is_outlier"]),
            ("outliers", result["is_outlier"]),
        ):
            assert (
                sorted(read_output_table(tmp_path, name)["customer_id"])
                == result["customer_id"][mask].tolist()
            )


def test_sample_is_uniform_and_independent_of_file_layout(
    spark, medium_dir, customers, tmp_path
):
    sample_ids = to_pandas_by_customer(
        profiling.seeded_customer_sample(spark, medium_dir)
    )["customer_id"]
    assert len(sample_ids) == sample_ids.nunique() == 1000
    for quartile_ids in np.array_split(customers["customer_id"].to_numpy(), 4):
        assert 0.19 <= sample_ids.isin(quartile_ids).mean() <= 0.31

    rows = read_rows(medium_dir, CUSTOMERS)[::-1]
    for part in range(3):
        write_file(
            tmp_path / "customer_info.parquet" / f"{part}.parquet",
            CUSTOMERS,
            rows[part::3],
        )
    assert sample_ids.equals(
        to_pandas_by_customer(profiling.seeded_customer_sample(spark, str(tmp_path)))[
            "customer_id"
        ]
    )
    assert not sample_ids.equals(
        to_pandas_by_customer(
            profiling.seeded_customer_sample(spark, medium_dir, seed=7)
        )["customer_id"]
    )
    assert profiling.seeded_customer_sample(
        spark, medium_dir, count=5000
    ).count() == len(customers)


def test_approximate_profile_is_within_error_bounds(spark, medium_dir, customers):
    rows = profiling.approx_column_profile(spark, medium_dir).collect()
    assert [row.column_name for row in rows] == list(customers)
    for name, non_null_count, distinct_count, *quartiles in rows:
        values = customers[name].dropna()
        assert non_null_count == len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.03)
        for q, estimate in zip((0.25, 0.5, 0.75), quartiles):
            if name in NUMERIC_COLUMNS:
                assert (
                    values.quantile(q - 0.005, "lower")
                    <= estimate
                    <= values.quantile(q + 0.005, "higher")
                )
            else:
                assert estimate is None
