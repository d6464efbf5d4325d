"""Jobs that detect, cap and filter customer outliers."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize, collect_aggregates
from aislewise.operators.clustering.dbscan import classify_points
from aislewise.operators.columns import union_all
from aislewise.operators.neighbours.nearest import find_nearest_neighbours
from aislewise.operators.outliers import (
    cap_at,
    cap_by_iqr,
    flag_consensus_outliers,
    filter_by_iqr_sequentially,
)
from aislewise.operators.profile import column_ranges
from aislewise.operators.ranking import with_position
from aislewise.plans.inputs import households
from aislewise.plans.settings import COUNT_CAPS, CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import BEHAVIOUR_COLUMNS, CUSTOMERS, SPEND_COLUMNS

log = logging.getLogger(__name__)

# Maximum allowed distance below Q1 or above Q3, in multiples of the interquartile range (IQR).
IQR_MULTIPLIERS = {"normal": 1.5, "extreme": 3.0}


def iqr_cap_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap spend and count columns at 3 IQRs beyond the quartiles without dropping any rows."""
    columns = [
        *SPEND_COLUMNS,
        "distinct_stores_visited",
        "lifetime_total_distinct_products",
    ]
    customers = read_table(spark, data_dir, CUSTOMERS).select(CUSTOMER_KEY, *columns)
    return cap_by_iqr(
        customers, columns, IQR_MULTIPLIERS["extreme"], changed="capped_count"
    )


def iqr_sequential_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter outliers column by column and count the remaining customers for each of the :data:`IQR_MULTIPLIERS`.

    If ``output_dir`` is set, also writes the remaining customers to ``normal_survivors`` and ``extreme_survivors``.
    """
    customers = read_table(spark, data_dir, CUSTOMERS)
    results = dict(
        zip(
            IQR_MULTIPLIERS,
            filter_by_iqr_sequentially(
                customers, BEHAVIOUR_COLUMNS, list(IQR_MULTIPLIERS.values())
            ),
        )
    )
    if output_dir:
        inlier_tables = {
            f"{name}_survivors": result.survivors for name, result in results.items()
        }
        OutputFolder(spark, output_dir).write(parquet=inlier_tables)
    return union_all(
        result.steps.select(F.lit(name).alias("strictness"), "*")
        for name, result in results.items()
    )


def k_distance_curve(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Rank households by distance to their k-th nearest neighbour; the curve's knee suggests a DBSCAN radius.

    Each household counts as its own first neighbour. Households with missing values are excluded.
    """
    points = households(spark, data_dir).dropna(subset=list(BEHAVIOUR_COLUMNS))
    kth_neighbours = find_nearest_neighbours(
        points, CUSTOMER_KEY, BEHAVIOUR_COLUMNS, k - 1
    ).filter(F.col("neighbour_rank") == k - 1)
    distances = kth_neighbours.select(
        CUSTOMER_KEY, F.col("distance").alias("k_distance")
    )
    return with_position(distances, ["k_distance", CUSTOMER_KEY], "curve_position")


def density_outlier_screen(
    spark: SparkSession, data_dir: str, radius: float = 1500.0
) -> DataFrame:
    """Classify each household as ``core``, ``border`` or ``outlier`` using DBSCAN on unscaled values.

    The core point threshold is twice the number of feature columns. Households with missing values are ``incomplete``.
    """
    customers = households(spark, data_dir)
    complete = customers.dropna(subset=list(BEHAVIOUR_COLUMNS))
    classified = classify_points(
        complete, CUSTOMER_KEY, BEHAVIOUR_COLUMNS, radius, 2 * len(BEHAVIOUR_COLUMNS)
    )
    point_kind = F.col("point_kind")
    status = (
        F.when(point_kind.isNull(), "incomplete")
        .when(point_kind == "noise", "outlier")
        .otherwise(point_kind)
    )
    return customers.join(classified, CUSTOMER_KEY, "left").select(
        CUSTOMER_KEY, status.alias("status")
    )


def density_outlier_profile(
    spark: SparkSession, data_dir: str, radius: float = 1500.0
) -> DataFrame:
    """Compare column statistics of DBSCAN outliers and other complete households, for review before removal."""
    classified = density_outlier_screen(spark, data_dir, radius).filter(
        F.col("status") != "incomplete"
    )
    flags = classified.select(
        CUSTOMER_KEY, (F.col("status") == "outlier").alias("is_outlier")
    )
    stats = column_ranges(
        households(spark, data_dir).join(flags, CUSTOMER_KEY),
        BEHAVIOUR_COLUMNS,
        ["is_outlier"],
    )
    customer_count = F.col("rows").alias("customers")
    return stats.select(
        "is_outlier",
        "column_name",
        customer_count,
        "mean_value",
        "min_value",
        "max_value",
    )


def screen_by_consensus(
    customers: DataFrame, max_percent: float, seed: int
) -> tuple[DataFrame, DataFrame, bool]:
    """Return per-customer outlier flags, counts per flag, and whether the outlier rate exceeds ``max_percent``."""
    flags = materialize(
        flag_consensus_outliers(
            cap_at(customers, COUNT_CAPS), CUSTOMER_KEY, BEHAVIOUR_COLUMNS, seed
        )
    )
    flag_columns = ["iqr_flag", "density_flag", "map_flag", "is_outlier"]
    total, *flag_counts = collect_aggregates(
        flags, F.count("*"), *map(F.count_if, flag_columns)
    )
    report_rows = [
        (name, count, 100 * count / (total or 1))
        for name, count in zip(flag_columns, flag_counts)
    ]
    outlier_percent = report_rows[-1][-1]
    aborted = outlier_percent > max_percent
    if aborted:
        log.warning(
            "%.2f%% of the customers are outliers, over %s%%; none are removed.",
            outlier_percent,
            max_percent,
        )
    report = create_local_df(
        customers.sparkSession,
        report_rows,
        "test string, customers long, percent double",
    )
    return flags, report.withColumn("aborted", F.lit(aborted)), aborted


def consensus_outlier_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_percent: float = 5.0,
    seed: int = SEED,
) -> DataFrame:
    """Split out the customers flagged as outliers by all three detectors: IQR, density and SOM.

    Writes ``inliers``, ``outliers`` and the ``flag_counts`` report. If the outlier rate exceeds ``max_percent``, the
    flags are considered unreliable: the result is marked ``aborted`` and neither table is written. Tables from a
    previous run are invalidated first, so readers never see stale data or tables from different runs.
    """
    customers = cap_at(read_table(spark, data_dir, CUSTOMERS), COUNT_CAPS)
    flags, report, aborted = screen_by_consensus(customers, max_percent, seed)
    outliers = flags.filter("is_outlier").select(CUSTOMER_KEY)
    output = OutputFolder(spark, output_dir)
    join_types = {"inliers": "left_anti", "outliers": "left_semi"}
    for name in join_types:
        output.table(name).withdraw("The split was made again.")
    tables = {
        name: customers.join(outliers, CUSTOMER_KEY, how)
        for name, how in join_types.items()
        if not aborted
    }
    output.write(parquet=tables, csv={"flag_counts": report})
    return flags.withColumn("aborted", F.lit(aborted))
