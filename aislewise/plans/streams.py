"""Streaming jobs that process all available files, stop, and return the current result.

Rerunning a job with the same ``output_dir`` resumes from its checkpoint. For a long-running stream, start
the classes in :mod:`aislewise.streaming` with an ``interval``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.centroids import Centroids
from aislewise.plans.inputs import read_segment_labels, read_segmented_table
from aislewise.sources.files import read_table, stream_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BASKETS,
    CUSTOMER_CSV_LINES,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    HELD_OUT_FEATURES,
    SEGMENT_CATALOG,
)
from aislewise.streaming.basket_intake import BasketIntake
from aislewise.streaming.customer_upsert import CustomerUpsert
from aislewise.streaming.item_support import MonthlyItemSupport
from aislewise.streaming.scoring import SegmentScoring


def stream_basket_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest baskets and return the daily totals, retracting an invoice when a duplicate of its ID arrives."""
    intake = BasketIntake(spark, OutputFolder(spark, output_dir).path)
    intake.start(
        stream_table(spark, data_dir, BASKETS, files_per_batch)
    ).awaitTermination()
    return intake.daily_totals.read()


def stream_segment_item_support(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each product's monthly support per segment as baskets arrive."""
    monthly_support = MonthlyItemSupport(
        read_segment_labels(spark, data_dir), OutputFolder(spark, output_dir).path
    )
    monthly_support.start(
        stream_table(spark, data_dir, BASKETS, files_per_batch)
    ).awaitTermination()
    return monthly_support.support().withColumnRenamed(
        "total_baskets", "segment_baskets"
    )


def stream_segment_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assign each incoming customer to the nearest segment and add its recommended action."""
    centroids = Centroids.fit(
        read_segmented_table(spark, data_dir, CUSTOMER_FEATURES), "segment", FEATURES
    )
    catalog_df = read_table(spark, data_dir, SEGMENT_CATALOG)
    scoring = SegmentScoring(
        centroids, catalog_df, OutputFolder(spark, output_dir).path
    )
    scoring.start(
        stream_table(spark, data_dir, HELD_OUT_FEATURES, files_per_batch)
    ).awaitTermination()
    return scoring.scores.read()


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert incoming CSV exports into the customer table, keeping the latest export regardless of arrival order."""
    upsert = CustomerUpsert(spark, OutputFolder(spark, output_dir).path)
    lines_df = stream_table(spark, data_dir, CUSTOMER_CSV_LINES, files_per_batch)
    upsert.start(read_table(spark, data_dir, CUSTOMERS), lines_df).awaitTermination()
    return upsert.customers.read().drop("exported_at")
