"""Edge-case tests for quantiles, scalers, correlations and data quality checks."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from aislewise.execution import create_local_df
from aislewise.operators import correlation, inversions, quality, quantiles
from aislewise.operators.columns import MissingColumnsError, melt, find_columns
from aislewise.operators.distributions import histograms
from aislewise.operators.imputation import fill_with_medians, imputation_issues
from aislewise.operators.outliers import cap_by_iqr, filter_by_iqr_sequentially
from aislewise.operators.profile import describe, count_missing_values
from aislewise.operators.scaling import METHODS, Scaler, fit_scaler
from tests.support.tables import matrix_to_df

NAN = np.nan


@pytest.mark.parametrize("buckets", [4096, 8])
def test_quantiles_are_exact_for_skewed_distributions(spark, monkeypatch, buckets):
    monkeypatch.setattr(quantiles, "BUCKETS_PER_SPLIT", buckets)
    monkeypatch.setattr(quantiles, "ROWS_PER_SORT", buckets)
    rng, row_count = np.random.default_rng(0), 6002
    matrix = np.column_stack(
        [
            1e9 + rng.random(row_count),
            rng.normal(size=row_count) * 10.0 ** rng.integers(-300, 300, row_count),
            np.where(
                rng.random(row_count) < 0.4, 1.0, 1 + rng.normal(size=row_count) * 1e-9
            ),
            np.where(
                rng.random(row_count) < 0.5, NAN, rng.integers(-2, 3, row_count) * -1.0
            ),
            np.r_[5.0, np.full(row_count - 1, NAN)],
            np.full(row_count, NAN),
        ]
    )
    df, columns = matrix_to_df(spark, matrix)
    probabilities = {"least": 0.0, "q1": 0.25, "middle": 0.5, "high": 0.9, "most": 1.0}
    actual = sorted(
        quantiles.exact_quantiles(
            melt(df, [], columns), ["column_name"], probabilities
        ).collect()
    )
    assert [row.column_name for row in actual] == columns[:-1]
    expected = np.nanquantile(matrix[:, :-1], [*probabilities.values()], axis=0).T
    assert_allclose([row[1:] for row in actual], expected, rtol=1e-13)


def test_quantiles_handle_null_group_key(spark, either_join):
    rows = [(name, 1000 + value / 8) for name in (None, "a") for value in range(4)]
    actual = quantiles.exact_quantiles(
        create_local_df(spark, rows, "name string, value double"),
        ["name"],
        {"middle": 0.5},
    )
    assert dict(actual.collect()) == {None: 1000.1875, "a": 1000.1875}


def test_summaries_handle_constant_single_value_and_all_null_columns(spark):
    matrix = np.array(
        [[1, 0.1, 4, NAN], [2, 0.1, NAN, NAN], [3, 0.1, NAN, NAN], [10, 0.1, NAN, NAN]]
    )
    df, columns = matrix_to_df(spark, matrix)
    skewed, constant, single, empty = sorted(describe(df, columns).collect())
    assert (skewed.q1, skewed.q3, skewed.skewness) == pytest.approx(
        (1.75, 4.75, 1.7636), abs=1e-4
    )
    assert (constant.std_value, constant.skewness) == (0.0, 0.0)
    assert (single.median_value, single.std_value, single.skewness) == (4.0, None, None)
    assert set(empty[1:]) == {0, None}
    assert sorted(histograms(df, ["c2", "c3"], 2).collect()) == [
        ("c2", 0, 3.5, 4.0, 0),
        ("c2", 1, 4.0, 4.5, 1),
    ]


def test_missing_percent_rounds_half_to_even(spark):
    df = spark.range(800).select(
        *[
            F.when(F.col("id") >= null_count, 1).alias(f"lacks_{null_count}")
            for null_count in (1, 3)
        ]
    )
    assert count_missing_values(df).collect() == [
        ("lacks_1", 1, 0.12),
        ("lacks_3", 3, 0.38),
    ]


@pytest.mark.parametrize("method", METHODS)
def test_reloaded_scaler_inverts_its_transform(spark, method):
    matrix = np.array([[1, 0.1, NAN], [2, 0.1, NAN], [NAN, 0.1, NAN], [10, 0.1, NAN]])
    df, columns = matrix_to_df(spark, matrix)
    scaler = Scaler.from_table(fit_scaler(df, columns, method).to_table(spark))
    assert {row.c1 for row in scaler.apply(df).collect()} == {0.0}
    assert_allclose(
        scaler.invert(scaler.apply(df)).toArrow().to_pandas()[columns], matrix
    )


def test_fit_scaler_rejects_unknown_method(spark):
    with pytest.raises(ValueError, match="logarithmic"):
        fit_scaler(spark.range(1), ["id"], "logarithmic")


def test_zero_iqr_caps_to_constant_and_filters_out_all_rows(spark):
    df, columns = matrix_to_df(
        spark, np.array([[2, 1], [2, 2], [2, 3], [2, 4], [9, 5], [NAN, 6]], float)
    )
    assert [row.c0 for row in cap_by_iqr(df, ["c0"]).collect()] == [2, 2, 2, 2, 2, None]
    assert [row.c0 for row in fill_with_medians(df, ["c0"]).collect()] == [
        2,
        2,
        2,
        2,
        9,
        2,
    ]
    (filtered,) = filter_by_iqr_sequentially(df, columns, [1.5])
    assert filtered.steps.collect() == [
        (1, "c0", 2.0, 2.0, 0, 0.0),
        (2, "c1", None, None, 0, 0.0),
    ]
    assert filtered.survivors.isEmpty()


@pytest.fixture(scope="module")
def gappy():
    """Return a matrix with ties and NaNs. Column c3 is constant wherever c4 has a value, and c5 is all NaN."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=400)
    matrix = np.column_stack(
        [
            1e8 + base,
            (base + rng.normal(size=400)).round(),
            -np.exp(base),
            np.where(base > 0, 0.1, 7.0),
            base,
            base,
        ]
    )
    matrix[rng.random(matrix.shape) < 0.1] = NAN
    matrix[base <= 0, 4] = matrix[:, 5] = NAN
    return matrix


@pytest.mark.parametrize("method", ["pearson", "spearman"])
def test_correlations_use_pairwise_complete_rows(spark, gappy, method):
    df, columns = matrix_to_df(spark, gappy)
    actual = (
        correlation.pearson(df, columns)
        if method == "pearson"
        else correlation.spearman(df, "id", columns)
    )
    pdf = pd.DataFrame(gappy, columns=columns)
    expected = pdf.corr(method).fillna(9)
    assert actual.count() == 15
    for a, b, count, coefficient in actual.fillna(9).collect():
        assert count == len(pdf[[a, b]].dropna())
        assert coefficient == pytest.approx(expected[a][b], abs=1e-7)


def test_pearson_is_numerically_stable_across_batches_tasks_and_groups(spark):
    rng = np.random.default_rng(0)
    base, noise = rng.integers(0, 1000, (2, 45_000)).astype(float)
    rare = rng.random(len(base)) < 0.1
    odd = np.arange(len(base)) % 2 == 1
    # Where the last column is non-null, the first is far from its overall mean and the second is constant.
    matrix = np.column_stack(
        [
            base + 1e12 * rare,
            np.where(rare, 0.1, noise),
            np.where(rare, base + noise, np.nan),
        ]
    )
    df, columns = matrix_to_df(
        spark, matrix, group=["odd" if is_odd else None for is_odd in odd]
    )
    actual = {
        row[:3]: row[3:]
        for row in correlation.pearson(df.repartition(2), columns, ["group"]).collect()
    }
    for group, mask in (("odd", rare & odd), (None, rare & ~odd)):
        expected = np.corrcoef(base[mask], matrix[mask, 2])[0, 1]
        assert actual[group, "c0", "c2"] == (
            mask.sum(),
            pytest.approx(expected, abs=1e-12),
        )
        assert actual[group, "c1", "c2"] == (mask.sum(), None)


@pytest.mark.parametrize("cells_per_task", [250_000, 10])
def test_kendall_counts_match_brute_force(spark, gappy, monkeypatch, cells_per_task):
    monkeypatch.setattr(inversions, "CELLS_PER_TASK", cells_per_task)
    df, columns = matrix_to_df(spark, gappy)
    for row, pair in zip(
        sorted(correlation.kendall(df, columns).collect()),
        combinations(gappy.T, 2),
        strict=True,
    ):
        complete_cases = np.array(pair)[:, ~np.isnan(pair).any(axis=0)]
        x, y = (np.sign(np.subtract.outer(values, values)) for values in complete_cases)
        assert row[2:5] == (
            complete_cases.shape[1],
            (x * y > 0).sum() / 2,
            (x * y < 0).sum() / 2,
        )
        denominator = np.sqrt((x**2).sum() * (y**2).sum())
        assert row.tau_b == (
            pytest.approx((x * y).sum() / denominator) if denominator else None
        )


def test_only_in_range_whole_doubles_are_cast_to_long(spark):
    df, _ = matrix_to_df(spark, np.array([[1, 1.5, 2.0**63, NAN], [NAN, 2, 0, NAN]]))
    cast_df = quality.cast_whole_doubles_to_long(df)
    assert find_columns(cast_df, LongType, exclude=["id"]) == ["c0", "c3"]
    assert [row.c0 for row in cast_df.collect()] == [1, None]


def test_implausible_imputations_are_reported(spark):
    original_df, columns = matrix_to_df(
        spark, np.array([[1, 1, -3, -3], [NAN, NAN, NAN, NAN]])
    )
    imputed_df, _ = matrix_to_df(spark, np.array([[1, 1, -3, -3], [1.6, 1.5, -3, -3]]))
    assert imputation_issues(
        original_df, imputed_df, columns, signed=["c3"]
    ).collect() == [
        ("c0", "maximum_grew", 1.0, 1.6),
        ("c2", "negative_minimum", -3.0, -3.0),
    ]


def test_quality_checks_raise_descriptive_errors(spark):
    df, columns = matrix_to_df(spark, np.array([[1, NAN, NAN], [1, 2, NAN]]))
    with pytest.raises(quality.DataQualityError, match="left in: c1$"):
        quality.verify_no_nulls(df, columns)
    with pytest.raises(quality.DataQualityError, match="1 repeated values of c0"):
        quality.verify_unique(df, "c0")
    with pytest.raises(quality.DataQualityError, match="1 values of id"):
        quality.verify_same_keys(df, df.where("id = 0"), "id")
    with pytest.raises(MissingColumnsError, match="year, hour"):
        quality.find_range_violations(
            df, "id", {"year": (0.0, 1.0), "c0": (0.0, 1.0), "hour": (0.0, 1.0)}
        )
