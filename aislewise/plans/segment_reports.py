"""Reports that profile the customers in each stored segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.functions.customers import has_loyalty_card, share_or_zero
from aislewise.functions.dates import decode_cyclic
from aislewise.functions.numeric import sum_columns
from aislewise.operators.columns import melt
from aislewise.operators.distributions import box_plots
from aislewise.operators.joins import join_lookup
from aislewise.operators.profile import column_ranges
from aislewise.operators.segments import (
    pivot_to_matrix,
    compare_centroids,
    find_extreme_features,
    profile_groups,
    find_distinctive_features,
    value_shares,
)
from aislewise.plans.inputs import read_segmented_table
from aislewise.plans.settings import CUSTOMER_KEY
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    MEASURE_COLUMNS,
    SPEND_COLUMNS,
    spend_category,
)


def segment_spend_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean spend share per segment and category, weighting all customers equally."""
    customers_df = read_segmented_table(spark, data_dir, CUSTOMERS).withColumn(
        "total", sum_columns(SPEND_COLUMNS)
    )
    total = F.col("total")
    share_aggs = {
        spend_category(name): F.avg(share_or_zero(F.col(name), total))
        for name in SPEND_COLUMNS
    }
    summary_aggs = {
        "customers": F.count("*"),
        "spenders": F.count_if(total > 0),
        "mean_total": F.avg(total),
    }
    wide_df = customers_df.groupBy("segment").agg(
        *[expr.alias(name) for name, expr in (summary_aggs | share_aggs).items()]
    )
    long_df = melt(
        wide_df, ["segment", *summary_aggs], list(share_aggs), "category", "mean_share"
    )
    return long_df.select("segment", "category", *summary_aggs, "mean_share")


def segment_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each segment's size, customer share and feature means. Writes a rounded copy to ``segment_profile``."""
    profile_df = profile_groups(
        read_segmented_table(spark, data_dir, CUSTOMER_FEATURES), "segment", FEATURES
    )
    rounded_df = profile_df.withColumns(
        {name: F.bround(name, 2) for name in ["cluster_percentage", *FEATURES]}
    )
    OutputFolder(spark, output_dir).write(csv={"segment_profile": rounded_df})
    return profile_df


def characterize_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean, minimum and maximum of each customer measure per segment, in original units.

    Writes ``centroids`` and ``centroids_transposed`` as Parquet and ``customer_segments`` as CSV.
    """
    customers_df = read_segmented_table(spark, data_dir, CUSTOMERS)
    stats_df = materialize(
        column_ranges(customers_df, MEASURE_COLUMNS, ["segment"]).withColumnRenamed(
            "rows", "customers"
        )
    )
    centroid_tables = {
        "centroids": pivot_to_matrix(
            stats_df, "segment", "column_name", "mean_value", MEASURE_COLUMNS
        ),
        "centroids_transposed": pivot_to_matrix(
            stats_df, "column_name", "segment", "mean_value"
        ),
    }
    assignments_df = customers_df.select(CUSTOMER_KEY, "segment")
    OutputFolder(spark, output_dir).write(
        parquet=centroid_tables, csv={"customer_segments": assignments_df}
    )
    return stats_df.select(
        "segment",
        "column_name",
        "customers",
        "value_count",
        "mean_value",
        "min_value",
        "max_value",
    )


def segment_top_features(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each segment's highest and lowest features, to help name the segment."""
    return find_extreme_features(
        read_segmented_table(spark, data_dir, CUSTOMER_FEATURES),
        "segment",
        FEATURES,
        count,
    )


def segment_signature_features(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Find the features in which each segment deviates most from the population, independent of feature scale."""
    distinctive_df = find_distinctive_features(
        read_segmented_table(spark, data_dir, CUSTOMER_FEATURES),
        "segment",
        FEATURES,
        count,
    )
    return distinctive_df.withColumnRenamed("group_mean", "segment_mean")


def segment_centroid_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment centroids scaled to [0, 1] per column, along with the average across segments."""
    return compare_centroids(
        read_segmented_table(spark, data_dir, CUSTOMERS), "segment", BEHAVIOUR_COLUMNS
    )


def segment_flag_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gender distribution and the share of loyalty card holders in each segment."""
    attributes = {
        "gender": (F.col("customer_gender"), ["male", "female"]),
        "loyalty_card": (
            F.when(has_loyalty_card() == 1, "yes").otherwise("no"),
            ["yes", "no"],
        ),
    }
    shares_df = value_shares(
        read_segmented_table(spark, data_dir, CUSTOMERS), "segment", attributes
    )
    return shares_df.withColumnsRenamed({"value": "flag_value", "rows": "customers"})


def segment_shopping_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of typical shopping hours (0-23) per segment, for campaign scheduling."""
    hour = F.rint(decode_cyclic(F.col("hour_sin"), F.col("hour_cos"))).cast("int") % 24
    grouped = read_segmented_table(spark, data_dir, CUSTOMER_FEATURES).groupBy(
        "segment", hour.alias("typical_hour")
    )
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy("segment"))
    return grouped.agg(F.count("*").alias("customers")).withColumn("share", share)


def segment_boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per segment and column: quartiles, whiskers and outlier counts."""
    customers_df = materialize(
        read_segmented_table(spark, data_dir, CUSTOMERS).select(
            "segment", *BEHAVIOUR_COLUMNS
        )
    )
    return box_plots(customers_df, BEHAVIOUR_COLUMNS, ["segment"])


def segment_heavy_complainers(
    spark: SparkSession, data_dir: str, complaint_threshold: int = 4
) -> DataFrame:
    """List the customers in each segment whose complaint count exceeds ``complaint_threshold``."""
    customers_df = read_segmented_table(spark, data_dir, CUSTOMERS).filter(
        F.col("number_complaints") > complaint_threshold
    )
    complainers_df = materialize(
        customers_df.select(
            CUSTOMER_KEY, "segment", "customer_name", "number_complaints"
        )
    )
    counts_df = complainers_df.groupBy("segment").agg(
        F.count("*").alias("segment_complainers")
    )
    return join_lookup(complainers_df, counts_df, ["segment"]).select(
        *complainers_df.columns, "segment_complainers"
    )
