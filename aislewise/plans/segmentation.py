"""End-to-end jobs that assign every customer to a segment from prepared features."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize
from aislewise.functions.geo import Circle
from aislewise.functions.numeric import percent
from aislewise.operators.clustering.hierarchy import build_hierarchy
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.peel_off import PeelOffStep, PeelOffResult, peel_off
from aislewise.operators.clustering.silhouette import score_partitions
from aislewise.operators.columns import MissingColumnsError, union_all
from aislewise.operators.joins import join_lookup
from aislewise.operators.quality import verify_same_keys
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.inputs import filter_unseen_customers
from aislewise.plans.settings import CUSTOMER_KEY, SEED, TOWN
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    CONTINUOUS_FEATURES,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
    HELD_OUT_FEATURES,
    SEGMENT_CATALOG,
)

log = logging.getLogger(__name__)

CLUSTERING_STAGES = (
    PeelOffStep("ward", clusters=7, accept=4),
    PeelOffStep("kmeans", clusters=5, accept=1),
    PeelOffStep("ward", clusters=3, accept=3),
)
OUT_OF_TOWN_SEGMENT = 0


def segment_customers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means, assign training and held-out customers, and join each cluster's name and action from the catalog.

    Clusters are numbered by descending size. Writes ``customer_segments``, ``training_segments``,
    ``cluster_profile``, ``centroids`` and ``segment_actions`` as CSV. If the held-out table is missing or
    lacks feature columns, the job logs a warning and continues without it.
    """
    training_df = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(training_df, CUSTOMER_KEY, FEATURES) as points:
        model = fit_kmeans(points, [clusters], seed)[0].by_size()

    all_customers_df = _union_with_origin(
        training_df, _load_held_out_customers(spark, data_dir, training_df, FEATURES)
    )
    assignments_df = model.assign(all_customers_df, distance="distance").select(
        CUSTOMER_KEY, "origin", "cluster_no", "distance"
    )
    catalog_columns = ["segment", "recommended_action"]
    catalog_df = read_table(spark, data_dir, SEGMENT_CATALOG).select(
        "cluster_no", *catalog_columns
    )
    segments_df = materialize(
        join_lookup(assignments_df, catalog_df, ["cluster_no"], "left").select(
            *assignments_df.columns, *catalog_columns
        )
    )

    cluster_percentage = percent(F.col("cluster_size"), F.lit(points.count)).alias(
        "cluster_percentage"
    )
    output_tables = {
        "customer_segments": segments_df,
        "training_segments": segments_df.filter(F.col("origin") == "main"),
        "cluster_profile": model.centroid_table(spark).select(
            "cluster_no", "cluster_size", cluster_percentage, *FEATURES
        ),
        "centroids": model.centroid_table(spark, decimals=3).drop("cluster_size"),
        "segment_actions": segments_df.select(*catalog_columns).distinct(),
    }
    OutputFolder(spark, output_dir).write(csv=output_tables)
    return segments_df


def two_level_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 6,
    micro_count: int = 20,
    seed: int = SEED,
) -> DataFrame:
    """Compare flat k-means with Ward linkage over k-means micro-clusters, using the same final cluster count.

    Held-out customers are assigned to the flat cluster with the nearest mean. Writes each clustering's centroids
    and sizes, ``micro_merges`` and ``silhouettes``. Returns an empty result if the input is missing or empty.
    """
    training_df = read_table(spark, data_dir, CUSTOMER_FEATURES, missing="empty")
    with PointSet.of(training_df, CUSTOMER_KEY, CONTINUOUS_FEATURES) as points:
        flat_model, micro_model = (
            model.by_size()
            for model in fit_kmeans(points, [clusters, micro_count], seed)
        )
        hierarchy = build_hierarchy(micro_model, weighted=False)
        macro_model = hierarchy.cut(clusters)
        silhouettes = dict(
            zip(
                ("flat", "macro"),
                score_partitions(points, [flat_model, macro_model], seed),
            )
        )
    best_clustering = max(
        silhouettes,
        key=lambda name: -math.inf if silhouettes[name] is None else silhouettes[name],
    )

    output_tables = {
        "flat_centroids": flat_model.centroid_table(spark),
        "micro_centroids": micro_model.centroid_table(spark),
        "macro_centroids": macro_model.centroid_table(spark).withColumn(
            "cluster_no", F.col("cluster_no") + 1
        ),
        "micro_merges": hierarchy.merge_table(spark),
        "silhouettes": create_local_df(
            spark, silhouettes.items(), "labeling string, silhouette double"
        ),
    }
    OutputFolder(spark, output_dir).write(parquet=output_tables)

    assignments_df = macro_model.assign(
        micro_model.assign(
            flat_model.assign(training_df, "flat_cluster"), "micro_cluster"
        ),
        "macro_cluster",
    )
    held_out_df = _load_held_out_customers(
        spark, data_dir, training_df, CONTINUOUS_FEATURES
    ).filter(F.lit(points.count > 0))
    return _union_with_origin(
        assignments_df, flat_model.around_means().assign(held_out_df, "flat_cluster")
    ).select(
        CUSTOMER_KEY,
        "origin",
        "flat_cluster",
        "micro_cluster",
        (F.col("macro_cluster") + 1).alias("macro_cluster"),
        F.lit(best_clustering).alias("better"),
    )


def cluster_customers_iteratively(
    customers_df: DataFrame, features: Sequence[str], seed: int
) -> PeelOffResult:
    """Assign ``out_of_town`` customers to one segment and cluster the rest using :data:`CLUSTERING_STAGES`."""
    result = peel_off(
        customers_df.filter(~F.col("out_of_town")),
        CUSTOMER_KEY,
        features,
        CLUSTERING_STAGES,
        seed,
    )
    out_of_town_labels = {
        "accepted_round": F.lit(0),
        "segment_no": F.lit(OUT_OF_TOWN_SEGMENT),
    }
    out_of_town_df = (
        customers_df.filter("out_of_town")
        .select(CUSTOMER_KEY, "out_of_town")
        .withColumns(out_of_town_labels)
    )
    assignments_df = union_all(
        [result.assignments.withColumn("out_of_town", F.lit(False)), out_of_town_df]
    )
    verify_same_keys(customers_df, assignments_df, CUSTOMER_KEY)
    return result._replace(
        assignments=assignments_df.select(
            CUSTOMER_KEY, "out_of_town", *result.assignments.drop(CUSTOMER_KEY).columns
        )
    )


def peel_off_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    town: Circle = TOWN,
    seed: int = SEED,
) -> DataFrame:
    """Segment iteratively: accept well-separated clusters and recluster the rest until all customers are assigned.

    Writes the assignments to ``classified_customers`` and each stage's centroids and sizes to ``cluster_centroids``.
    """
    residents_df = read_table(spark, data_dir, CUSTOMERS).filter(town.contains())
    flagged_df = read_table(spark, data_dir, CUSTOMER_FEATURES).join(
        residents_df.select(CUSTOMER_KEY, F.lit(False).alias("out_of_town")),
        CUSTOMER_KEY,
        "left",
    )
    result = cluster_customers_iteratively(
        materialize(flagged_df.fillna({"out_of_town": True})), FEATURES, seed
    )
    OutputFolder(spark, output_dir).write(
        parquet={"classified_customers": result.assignments},
        csv={"cluster_centroids": result.centroids},
    )
    return result.assignments


def _load_held_out_customers(
    spark: SparkSession, data_dir: str, training_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    try:
        return filter_unseen_customers(
            read_table(spark, data_dir, HELD_OUT_FEATURES), training_df, features
        )
    except (FileNotFoundError, MissingColumnsError) as error:
        log.warning("No held-out customers are placed. %s", error)
        return create_local_df(spark, [], HELD_OUT_FEATURES.schema)


def _union_with_origin(training_df: DataFrame, held_out_df: DataFrame) -> DataFrame:
    return union_all(
        [
            training_df.withColumn("origin", F.lit("main")),
            held_out_df.withColumn("origin", F.lit("held_out")),
        ]
    )
