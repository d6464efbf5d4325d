"""K-nearest neighbour (KNN) imputation of missing values in the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, materialize
from aislewise.functions.customers import children, smoothed_share
from aislewise.functions.numeric import sum_columns
from aislewise.operators.imputation import (
    apply_imputed_values,
    imputation_issues,
    impute_from_neighbours,
)
from aislewise.operators.neighbours.nearest import Tolerance
from aislewise.operators.scaling import fit_scaler
from aislewise.plans.inputs import households
from aislewise.plans.settings import COORDINATES, CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import CUSTOMERS, MEASURE_COLUMNS, SPEND_COLUMNS


def knn_impute_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute each missing value from the five nearest neighbours, with and without standardizing first.

    Writes ``customers_filled``, using the standardized estimates, and reports its ``imputation_issues``.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)

    def impute_standardized() -> DataFrame:
        scaler = fit_scaler(customers, MEASURE_COLUMNS, "standard")
        imputed_values = materialize(
            impute_from_neighbours(
                customers, CUSTOMER_KEY, MEASURE_COLUMNS, scaler=scaler
            ).drop("donor_ids")
        )
        output = OutputFolder(spark, output_dir)
        filled = output.table("customers_filled").replace(
            apply_imputed_values(
                customers, CUSTOMER_KEY, MEASURE_COLUMNS, imputed_values
            )
        )
        output.write(
            csv={
                "imputation_issues": imputation_issues(
                    customers, filled, MEASURE_COLUMNS, COORDINATES
                )
            }
        )
        return imputed_values

    def impute_unscaled() -> DataFrame:
        imputed_values = impute_from_neighbours(
            customers, CUSTOMER_KEY, MEASURE_COLUMNS
        )
        return materialize(
            imputed_values.select(
                CUSTOMER_KEY,
                "column_name",
                F.col("imputed_value").alias("imputed_unscaled"),
            )
        )

    standardized_result, unscaled_result = run_in_parallel(
        spark, [impute_standardized, impute_unscaled]
    )
    return standardized_result.join(unscaled_result, [CUSTOMER_KEY, "column_name"])


def knn_impute_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in six household measures using distance-weighted KNN with four neighbours."""
    vegetable_spend = F.col("lifetime_spend_vegetables")
    measures = households(spark, data_dir).select(
        CUSTOMER_KEY,
        children().alias("children"),
        "number_complaints",
        "distinct_stores_visited",
        "typical_hour",
        vegetable_spend,
        smoothed_share(vegetable_spend, sum_columns(SPEND_COLUMNS)).alias(
            "vegetable_share"
        ),
    )
    imputed_values = impute_from_neighbours(
        measures,
        CUSTOMER_KEY,
        measures.drop(CUSTOMER_KEY).columns,
        donors=4,
        weigh_by_distance=True,
    )
    return imputed_values.drop("donor_ids")


def approx_knn_impute(
    spark: SparkSession, data_dir: str, recall: float = 0.998, stretch: float = 1.25
) -> DataFrame:
    """Impute missing values from five approximate nearest neighbours, for datasets too large for exact search.

    A fraction ``recall`` of the donors is within ``stretch`` times the distance to the true fifth-nearest neighbour.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    scaler = fit_scaler(customers, MEASURE_COLUMNS, "standard")
    return impute_from_neighbours(
        customers,
        CUSTOMER_KEY,
        MEASURE_COLUMNS,
        scaler=scaler,
        tolerance=Tolerance(recall, stretch),
    )
