"""Exploratory data profiling jobs for the customer table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType

from aislewise.execution import create_local_df
from aislewise.functions.customers import cohort
from aislewise.operators import profile
from aislewise.operators.columns import melt
from aislewise.operators.quality import cast_whole_doubles_to_long
from aislewise.operators.ranking import top_per_group, top_rows
from aislewise.operators.sampling import head_and_tail, sample_rows
from aislewise.plans.settings import COORDINATES, CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    COUNT_COLUMNS,
    CUSTOMERS,
    NUMERIC_COLUMNS,
    SPEND_COLUMNS,
    TEXT_COLUMNS,
    spend_category,
)

COLUMN_SETS = {
    "whole_row": (*TEXT_COLUMNS, *NUMERIC_COLUMNS),
    "family": ("customer_gender", "kids_home", "teens_home"),
}

_TYPE_NAMES = {LongType(): "integer", DoubleType(): "double", StringType(): "string"}


def customer_head_tail(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the first and last ``count`` customer records, ordered by ID."""
    return head_and_tail(read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, count)


def seeded_customer_sample(
    spark: SparkSession, data_dir: str, count: int = 1000, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of ``count`` customers with their names and coordinates."""
    customers = read_table(spark, data_dir, CUSTOMERS).select(
        CUSTOMER_KEY, "customer_name", *COORDINATES
    )
    return sample_rows(customers, CUSTOMER_KEY, count, seed)


def missing_value_report(
    spark: SparkSession, data_dir: str, threshold_percent: float = 30.0
) -> DataFrame:
    """Rank the customer columns by missing value count and flag those above ``threshold_percent``."""
    customers = read_table(spark, data_dir, CUSTOMERS)
    exceeds_threshold = F.coalesce(
        F.col("missing_percent") > threshold_percent, F.lit(False)
    )
    report = profile.count_missing_values(customers).withColumn(
        "over_threshold", exceeds_threshold
    )
    return top_rows(
        report,
        [F.desc("missing_count"), "column_name"],
        len(customers.columns),
        "missing_rank",
    )


def numeric_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each numeric customer column with exact quartiles, and rank the columns by absolute skewness."""
    summary = profile.describe(read_table(spark, data_dir, CUSTOMERS), NUMERIC_COLUMNS)
    return top_rows(
        summary,
        [F.abs("skewness").desc_nulls_last(), "column_name"],
        len(NUMERIC_COLUMNS),
        "skew_rank",
    )


def text_column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the value count, distinct count and most frequent value of each text column."""
    summary = profile.profile_values(
        read_table(spark, data_dir, CUSTOMERS), TEXT_COLUMNS
    )
    return summary.select(
        "column_name", "value_count", "distinct_count", "top_value", "top_count"
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a very large customer table in one scan, with approximate quartiles and distinct counts."""
    return profile.approximate_profile(read_table(spark, data_dir, CUSTOMERS))


def column_type_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Audit the customer schema for binary columns, negative values and doubles that could be integers.

    Writes ``customers_retyped``, a copy with those double columns cast to 64-bit integers.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    OutputFolder(spark, output_dir).write(
        parquet={"customers_retyped": cast_whole_doubles_to_long(customers)}
    )
    fields = [
        (field.name, ordinal, _TYPE_NAMES[field.dataType], field.name in SPEND_COLUMNS)
        for ordinal, field in enumerate(customers.schema, start=1)
    ]
    column_metadata = create_local_df(
        spark, fields, "column_name string, ordinal int, kind string, is_spend boolean"
    )
    report = profile.profile_values(customers, customers.columns).join(
        F.broadcast(column_metadata), "column_name"
    )
    is_binary = (F.col("distinct_count") == 2).alias("is_binary")
    return report.select(
        *column_metadata.columns,
        "row_count",
        "distinct_count",
        is_binary,
        "has_negative",
        "whole_numbers",
    )


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per value of each discrete column, including the typical shopping hour."""
    discrete_columns = [*COUNT_COLUMNS, "typical_hour", "year_first_transaction"]
    return profile.value_counts(
        read_table(spark, data_dir, CUSTOMERS), discrete_columns
    ).select(
        "column_name",
        F.col("value").alias("category_value"),
        F.col("rows").alias("customers"),
        "share",
        F.col("count_rank").cast("int"),
    )


def value_combination_counts(
    spark: SparkSession,
    data_dir: str,
    column_sets: Mapping[str, Sequence[str]] = COLUMN_SETS,
) -> DataFrame:
    """Count customers per value combination in each column set (by default, the full record and family columns)."""
    counts = profile.count_combinations(
        read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, column_sets
    )
    return counts.withColumnsRenamed(
        {"first_key": "first_customer_id", "rows": "customers"}
    )


def spend_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the spend categories by lifetime revenue within the trade and household cohorts."""
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0.0)).alias(spend_category(name))
        for name in SPEND_COLUMNS
    ]
    wide_totals = (
        read_table(spark, data_dir, CUSTOMERS)
        .groupBy(cohort().alias("cohort"))
        .agg(*sum_exprs)
    )
    totals = melt(
        wide_totals, ["cohort"], wide_totals.columns[1:], "category", "total_spend"
    )
    return top_per_group(
        totals,
        ["cohort"],
        [F.desc("total_spend"), "category"],
        len(sum_exprs),
        "spend_rank",
    )
