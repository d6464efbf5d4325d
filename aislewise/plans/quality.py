"""Data quality reports for the raw tables: duplicates, out-of-range values and low-information columns."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.functions.customers import cohort
from aislewise.functions.dates import years_since
from aislewise.operators.duplicates import DuplicateKeySplit, find_duplicate_records
from aislewise.operators.quality import (
    count_above,
    flag_low_information_columns,
    find_range_violations,
)
from aislewise.plans.inputs import households
from aislewise.plans.settings import AS_OF, CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BASKETS,
    BEHAVIOUR_COLUMNS,
    CUSTOMERS,
    PROMOTION_SHARE,
)

# Columns used to match the same person across different customer IDs.
DUPLICATE_MATCH_COLUMNS = ("customer_name", "customer_birthdate")

# Manually chosen thresholds above which a household's value is considered unusual.
HOUSEHOLD_THRESHOLDS = {
    "distinct_stores_visited": 7,
    "kids_home": 8,
    "teens_home": 5,
    "number_complaints": 6,
    "customer_tenure": 25,
    "lifetime_spend_groceries": 26000,
    "lifetime_spend_electronics": 20000,
    "lifetime_spend_vegetables": 1900,
    "lifetime_spend_nonalcohol_drinks": 1800,
    "lifetime_spend_alcohol_drinks": 4300,
    "lifetime_spend_meat": 3200,
    "lifetime_spend_fish": 5300,
    "lifetime_spend_hygiene": 3300,
    "lifetime_total_distinct_products": 3200,
    PROMOTION_SHARE: 0.9,
}


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer records that share a name and birthdate, and flag exact duplicates."""
    duplicates = find_duplicate_records(
        read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, DUPLICATE_MATCH_COLUMNS
    )
    return duplicates.withColumnRenamed("first_key", "first_customer_id")


def duplicate_invoice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate invoices as ``resent`` (identical rows), ``contested`` (multiple customers) or ``altered``."""
    baskets = read_table(spark, data_dir, BASKETS)
    versions = DuplicateKeySplit(baskets, ["invoice_id"]).members().distinct()
    invoices = versions.groupBy("invoice_id", "row_count").agg(
        F.count("*").alias("distinct_rows"),
        F.count_distinct(CUSTOMER_KEY).alias("customers"),
        F.min("purchased_at").alias("first_purchased_at"),
        F.max("purchased_at").alias("last_purchased_at"),
    )
    duplicate_type = (
        F.when(F.col("distinct_rows") == 1, "resent")
        .when(F.col("customers") > 1, "contested")
        .otherwise("altered")
    )
    return invoices.withColumn("kind", duplicate_type)


def range_violation_report(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """List out-of-range customer values, such as future years or negative spend, with each violation's frequency."""
    valid_ranges = dict.fromkeys(BEHAVIOUR_COLUMNS, (0.0, math.inf)) | {
        "typical_hour": (0.0, 24.0),
        PROMOTION_SHARE: (0.0, 1.0),
        "year_first_transaction": (-math.inf, float(as_of.year)),
    }
    return find_range_violations(
        read_table(spark, data_dir, CUSTOMERS), CUSTOMER_KEY, valid_ranges
    )


def threshold_exceedance_counts(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the households that exceed each threshold in :data:`HOUSEHOLD_THRESHOLDS`."""
    tenure = years_since(F.col("year_first_transaction"), as_of.year)
    counts = count_above(
        households(spark, data_dir).withColumn("customer_tenure", tenure),
        HOUSEHOLD_THRESHOLDS,
    )
    return counts.withColumnRenamed("rows", "customers_above")


def low_information_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find constant and near-constant columns within the trade and household cohorts.

    Writes ``trade_customers`` and ``household_customers``, each without the columns marked ``dropped`` for that cohort.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    cohorts = customers.withColumn("cohort", cohort())
    report = materialize(
        flag_low_information_columns(
            cohorts,
            customers.columns,
            ["cohort"],
            keep=[CUSTOMER_KEY, "loyalty_card_number"],
        )
    )
    dropped_by_cohort = (
        report.groupBy("cohort")
        .agg(F.collect_list(F.when(F.col("dropped"), F.col("column_name"))))
        .collect()
    )
    tables = {
        f"{name}_customers": customers.filter(cohort() == name).drop(*columns)
        for name, columns in dropped_by_cohort
    }
    OutputFolder(spark, output_dir).write(parquet=tables)
    return report
