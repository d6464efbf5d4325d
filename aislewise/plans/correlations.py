"""Pairwise correlations between customer columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import spread
from aislewise.functions.customers import cohort
from aislewise.functions.numeric import sum_columns
from aislewise.operators.correlation import (
    kendall,
    pearson,
    spearman,
    filter_correlated_pairs,
)
from aislewise.plans.settings import CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.schemas import (
    COUNT_COLUMNS,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    MEASURE_COLUMNS,
    PROMOTION_SHARE,
    SPEND_COLUMNS,
)


def pearson_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between all customer measures, using pairwise-complete observations."""
    return pearson(read_table(spark, data_dir, CUSTOMERS), MEASURE_COLUMNS)


def high_correlation_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """List each cohort's highly correlated column pairs, to identify redundant columns."""
    derived_cols = {"cohort": cohort(), "total_spend": sum_columns(SPEND_COLUMNS)}
    customers = read_table(spark, data_dir, CUSTOMERS).withColumns(derived_cols)
    columns = [
        *(name for name in MEASURE_COLUMNS if name != PROMOTION_SHARE),
        "total_spend",
    ]
    return filter_correlated_pairs(
        pearson(customers, columns, ["cohort"]), threshold
    ).drop("pair_count")


def spearman_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman rank correlations, which are robust to outliers, between all model features."""
    correlations = spearman(
        spread(read_table(spark, data_dir, CUSTOMER_FEATURES)), CUSTOMER_KEY, FEATURES
    )
    return correlations.drop("pair_count").toDF("feature_a", "feature_b", "correlation")


def kendall_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tie-adjusted Kendall rank correlations between the discrete customer columns."""
    columns = [
        *COUNT_COLUMNS,
        "typical_hour",
        "lifetime_total_distinct_products",
        "year_first_transaction",
    ]
    return kendall(spread(read_table(spark, data_dir, CUSTOMERS)), columns)
