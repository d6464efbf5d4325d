"""Distributions of customer columns, aggregated into small, plot-ready tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.execution import spread
from aislewise.functions.customers import cohort
from aislewise.functions.numeric import sum_columns
from aislewise.operators.distributions import (
    box_plots,
    density_curves,
    histograms,
    joint_histograms,
)
from aislewise.plans.inputs import households
from aislewise.sources.files import read_table
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    CUSTOMERS,
    MEASURE_COLUMNS,
    SPEND_COLUMNS,
    SPEND_PREFIX,
)


def column_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Compute an equal-width histogram of every customer measure."""
    counts = histograms(read_table(spark, data_dir, CUSTOMERS), MEASURE_COLUMNS, bins)
    return counts.withColumnRenamed("rows", "customers")


def spend_density_curves(
    spark: SparkSession, data_dir: str, points: int = 200
) -> DataFrame:
    """Estimate the density of each spend column and of total spend per cohort; multiple modes suggest subgroups."""
    derived_cols = {"cohort": cohort(), "total_spend": sum_columns(SPEND_COLUMNS)}
    customers = spread(read_table(spark, data_dir, CUSTOMERS)).withColumns(derived_cols)
    return density_curves(
        customers, [*SPEND_COLUMNS, "total_spend"], ["cohort"], points
    )


def spend_pair_grid(
    spark: SparkSession,
    data_dir: str,
    categories: tuple[str, ...] = ("videogames", "electronics", "meat", "fish"),
    bins: int = 50,
) -> DataFrame:
    """Compute a 2D histogram of households per pair of spend columns: a binned scatter plot that retains outliers."""
    spend_cols = [f"{SPEND_PREFIX}{category}" for category in categories]
    return joint_histograms(
        households(spark, data_dir), spend_cols, bins
    ).withColumnRenamed("rows", "customers")


def cohort_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per cohort and column, used to choose outlier thresholds."""
    customers = read_table(spark, data_dir, CUSTOMERS).withColumn("cohort", cohort())
    return box_plots(customers, BEHAVIOUR_COLUMNS, ["cohort"])
