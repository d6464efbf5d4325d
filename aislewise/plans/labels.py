"""Jobs that update and publish the stored segment labels."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.centroids import Centroids
from aislewise.operators.profile import column_ranges
from aislewise.operators.segments import lookup_code_names
from aislewise.plans.inputs import (
    filter_unseen_customers,
    read_segment_labels,
    read_segmented_table,
)
from aislewise.plans.settings import CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    HELD_OUT_FEATURES,
    NUMERIC_COLUMNS,
    SEGMENT_CATALOG,
    SEGMENTS,
    WHOLESALE_CUSTOMERS,
)

log = logging.getLogger(__name__)

WHOLESALE_LABEL = "Wholesale"


def merge_assignments(labels: DataFrame, assignments: DataFrame) -> DataFrame:
    """Upsert ``assignments`` into ``labels`` without overwriting existing non-null segments.

    ``change`` records whether each row was kept, updated or inserted. The merge is idempotent.
    """
    incoming = assignments.select(
        CUSTOMER_KEY, F.col("segment").alias("_offered"), "distance"
    )
    merged = labels.withColumn("_listed", F.lit(True)).join(
        incoming, CUSTOMER_KEY, "full"
    )
    should_assign = F.col("segment").isNull() & F.col("_offered").isNotNull()
    updates = {
        "segment": F.coalesce("segment", "_offered"),
        "change": F.when(~should_assign, "kept")
        .when(F.col("_listed"), "updated")
        .otherwise("inserted"),
        "distance": F.when(should_assign, F.col("distance")),
    }
    return (
        merged.filter(F.col("_listed") | should_assign)
        .withColumns(updates)
        .select(*labels.columns, "change", "distance")
    )


def assign_unlabelled_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each unlabelled customer to the segment with the nearest centroid.

    Upserts the assignments into the ``customer_segments`` output table, which is initialized from the input labels.
    """
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    labels = read_table(spark, data_dir, SEGMENTS)
    held_out = filter_unseen_customers(
        read_table(spark, data_dir, HELD_OUT_FEATURES), features, FEATURES
    )
    centroids = Centroids.fit(
        read_segmented_table(spark, data_dir, CUSTOMER_FEATURES), "segment", FEATURES
    )
    unlabelled = features.unionByName(held_out).join(
        read_segment_labels(spark, data_dir), CUSTOMER_KEY, "left_anti"
    )
    assignments = materialize(
        centroids.assign(unlabelled, "segment").select(
            CUSTOMER_KEY, "segment", "distance"
        )
    )

    target_table = OutputFolder(spark, output_dir).table(SEGMENTS.name)
    current_labels = (
        target_table.read(SEGMENTS.schema) if target_table.exists() else labels
    )
    target_table.replace(
        merge_assignments(current_labels, assignments).select(*labels.columns)
    )
    return merge_assignments(labels.select(CUSTOMER_KEY, "segment"), assignments)


def publish_final_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge cluster codes and the wholesale list into one label name per customer, and report missing customers.

    ``status`` is ``missing`` for a customer in neither label source and ``unknown`` for a label without a customer.
    Overwrites ``final_labels`` and writes the ``missing_customers``, ``label_sizes`` and ``wholesale_summary`` reports.
    """
    catalog = read_table(spark, data_dir, SEGMENT_CATALOG).select(
        "cluster_no", "segment"
    )
    cluster_labels = lookup_code_names(
        read_table(spark, data_dir, SEGMENTS), "prior_cluster", catalog, "_name"
    )
    wholesale = read_table(spark, data_dir, WHOLESALE_CUSTOMERS)
    is_confirmed_wholesale = F.col("near_wholesaler") == 1
    true_lit = F.lit(True)
    joined = (
        read_table(spark, data_dir, CUSTOMERS)
        .select(CUSTOMER_KEY, true_lit.alias("_known"))
        .join(
            cluster_labels.select(CUSTOMER_KEY, "_name", true_lit.alias("_coded")),
            CUSTOMER_KEY,
            "full",
        )
        .join(
            wholesale.select(
                CUSTOMER_KEY, "near_wholesaler", true_lit.alias("_wholesale")
            ),
            CUSTOMER_KEY,
            "full",
        )
    )
    status = F.when(F.col("_known").isNull(), "unknown").when(
        F.col("_coded") | F.col("_wholesale"), "ok"
    )
    label = F.when(is_confirmed_wholesale, WHOLESALE_LABEL).otherwise(F.col("_name"))
    labels = materialize(
        joined.select(
            CUSTOMER_KEY,
            label.alias("label"),
            status.otherwise("missing").alias("status"),
        )
    )

    missing_customers = labels.filter(F.col("status") == "missing").select(CUSTOMER_KEY)
    log.info("%d customers are in neither label source.", missing_customers.count())
    reports = {
        "missing_customers": missing_customers,
        "label_sizes": labels.groupBy("label", "status").agg(
            F.count("*").alias("customers")
        ),
        "wholesale_summary": column_ranges(
            wholesale.filter(is_confirmed_wholesale), NUMERIC_COLUMNS
        ),
    }
    OutputFolder(spark, output_dir).write(
        parquet={"final_labels": labels.drop("status")}, csv=reports
    )
    return labels
