"""Evaluation of clustering algorithms and hyperparameters on the customer features."""

from __future__ import annotations

import logging
from functools import partial
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, create_local_df, materialize
from aislewise.functions.codes import nonzero_flag
from aislewise.operators.clustering.dbscan import NOISE_LABEL, dbscan
from aislewise.operators.clustering.dendrogram import Cover, top_of_dendrogram
from aislewise.operators.clustering.hierarchy import (
    LINKAGES,
    Hierarchy,
    build_hierarchy,
)
from aislewise.operators.clustering.kmeans import fit_kmeans, inertia
from aislewise.operators.clustering.mean_shift import (
    NoModesError,
    estimate_bandwidths,
    mean_shift,
    neighbour_count,
)
from aislewise.operators.clustering.partition import Partition, fit_micro_clusters
from aislewise.operators.clustering.scaler_choice import (
    ScalerTrial,
    select_best_trial,
    evaluate_scalers,
)
from aislewise.operators.clustering.silhouette import (
    SilhouetteScore,
    score_labeling,
    score_partitions,
)
from aislewise.operators.columns import melt, find_columns, union_all
from aislewise.operators.imputation import fill_with_medians
from aislewise.operators.segments import cross_tabulate
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.settings import CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BEHAVIOUR_COLUMNS,
    CUSTOMER_FEATURES,
    CUSTOMERS,
    FEATURES,
)

log = logging.getLogger(__name__)

DENDROGRAM_LEAVES = 50
_LABEL_PAIR_SCHEMA = (
    "struct<model_a: string, model_b: string, cluster_a: int, cluster_b: int>"
)


def scaler_contest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 4,
    seed: int = SEED,
) -> DataFrame:
    """Select standard, min-max or robust scaling by the silhouette score of the resulting k-means clusters.

    Customers with missing values are dropped. Writes the rest as ``customers_scaled``, using the best scaler.
    """
    customers = (
        read_table(spark, data_dir, CUSTOMERS)
        .select(CUSTOMER_KEY, *BEHAVIOUR_COLUMNS)
        .dropna()
    )
    trials = evaluate_scalers(
        customers, CUSTOMER_KEY, BEHAVIOUR_COLUMNS, clusters, seed
    )
    best_trial = select_best_trial(trials)
    OutputFolder(spark, output_dir).write(
        parquet={"customers_scaled": best_trial.scaler.apply(customers)}
    )
    return union_all(
        _assign_trial_labels(trial, customers).select(
            F.lit(trial.method).alias("scaler"),
            "*",
            F.lit(trial is best_trial).alias("is_best"),
        )
        for trial in trials
    )


def household_encoding_trial(
    spark: SparkSession, data_dir: str, clusters: int = 9, seed: int = SEED
) -> DataFrame:
    """Cluster with kids and teens as counts and again as binary flags, since large families can skew the clusters.

    Missing values are imputed with the column median, and a separate robust scaler is fitted per ``encoding``.
    """
    raw_customers = read_table(spark, data_dir, CUSTOMERS).select(
        CUSTOMER_KEY, *BEHAVIOUR_COLUMNS
    )
    count_encoded = fill_with_medians(raw_customers, BEHAVIOUR_COLUMNS).fillna(
        0.0, list(BEHAVIOUR_COLUMNS)
    )
    flag_encoded = count_encoded.withColumns(
        {
            name: nonzero_flag(F.col(name))
            for name in find_columns(count_encoded, suffix="_home")
        }
    )

    def fit_predict(encoding: str, customers: DataFrame) -> DataFrame:
        (trial,) = evaluate_scalers(
            customers, CUSTOMER_KEY, BEHAVIOUR_COLUMNS, clusters, seed, ["robust"]
        )
        return _assign_trial_labels(trial, customers).select(
            F.lit(encoding).alias("encoding"), "*"
        )

    return union_all(
        run_in_parallel(
            spark,
            [
                partial(fit_predict, "counts", count_encoded),
                partial(fit_predict, "flags", flag_encoded),
            ],
        )
    )


def kmeans_k_sweep(
    spark: SparkSession, data_dir: str, max_clusters: int = 10, seed: int = SEED
) -> DataFrame:
    """Fit k-means for each k from 1 to ``max_clusters`` and report inertia and silhouette, to help choose k."""
    k_values = range(1, max_clusters + 1)
    with PointSet.of(
        read_table(spark, data_dir, CUSTOMER_FEATURES), CUSTOMER_KEY, FEATURES
    ) as points:
        models = fit_kmeans(points, k_values, seed)
        silhouettes = score_partitions(points, models, seed)
    rows = [
        (k, model.centres.tolist(), model.sizes, inertia(model), silhouette)
        for k, model, silhouette in zip(k_values, models, silhouettes)
    ]
    schema = "k int, centroids array<array<double>>, cluster_sizes array<long>, inertia double, silhouette double"
    return create_local_df(spark, rows, schema)


def ward_segments(
    spark: SparkSession,
    data_dir: str,
    cuts: tuple[int, ...] = (7, 4, 3),
    seed: int = SEED,
) -> DataFrame:
    """Build a Ward hierarchy of all customers and cut it into nested clusters, numbered by descending size."""
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    tree = _build_ward_hierarchy(features, seed)
    leaf_labels = zip(
        range(len(tree.leaves)), *(tree.cut(k).by_size().owners for k in cuts)
    )
    label_cols = [f"cluster_{k}" for k in cuts]
    cluster_lookup = create_local_df(
        spark, leaf_labels, ", ".join(f"{name} int" for name in ["leaf", *label_cols])
    )
    return (
        tree.leaves.assign(features, "leaf")
        .join(F.broadcast(cluster_lookup), "leaf", "left")
        .select(CUSTOMER_KEY, *label_cols)
    )


def dendrogram_merge_table(
    spark: SparkSession, data_dir: str, linkage: str = "ward", seed: int = SEED
) -> DataFrame:
    """Return the merge table of a truncated dendrogram, applying ``linkage`` to the means of 50 Ward clusters."""
    tree = _build_ward_hierarchy(read_table(spark, data_dir, CUSTOMER_FEATURES), seed)
    return build_hierarchy(tree.cut(DENDROGRAM_LEAVES).by_size(), linkage).merge_table(
        spark
    )


def linkage_dendrograms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    linkages: tuple[str, ...] = ("single", "complete", "average"),
    seed: int = SEED,
) -> DataFrame:
    """Return a truncated dendrogram for each of the ``linkages``, with every customer's leaf assignment.

    Heights are distances between cluster members, not between cluster means. Writes ``merge_table``.
    """
    with PointSet.of(
        read_table(spark, data_dir, CUSTOMER_FEATURES), CUSTOMER_KEY, FEATURES
    ) as points:
        build_tree = partial(
            top_of_dendrogram,
            points,
            Cover.of(points, seed),
            leaves=DENDROGRAM_LEAVES,
            seed=seed,
        )
        trees = dict(
            zip(
                linkages,
                run_in_parallel(
                    spark, [partial(build_tree, linkage) for linkage in linkages]
                ),
            )
        )
    nodes = union_all(
        tree.nodes.select(F.lit(name).alias("linkage"), "*")
        for name, tree in trees.items()
    )
    members = union_all(
        tree.members.withColumn("linkage", F.lit(name)) for name, tree in trees.items()
    )
    OutputFolder(spark, output_dir).write(
        csv={"merge_table": nodes.dropna(subset="height").drop("parent_no")}
    )

    node_rows = nodes.select(
        "linkage", F.lit("node"), "node_no", "parent_no", "size", "height"
    )
    customer_rows = members.select(
        "linkage",
        F.lit("customer"),
        "id",
        F.col("leaf").cast("int"),
        F.lit(1),
        F.lit(None),
    )
    return node_rows.union(customer_rows).toDF(
        "linkage", "kind", "node_id", "parent_no", "customers", "height"
    )


def linkage_r_squared_curves(
    spark: SparkSession, data_dir: str, max_clusters: int = 6, seed: int = SEED
) -> DataFrame:
    """Compare the four linkages by explained variance (R-squared), all starting from the same leaves."""
    leaves = _build_ward_hierarchy(
        read_table(spark, data_dir, CUSTOMER_FEATURES), seed
    ).cut(2 * DENDROGRAM_LEAVES)
    trees = {linkage: build_hierarchy(leaves, linkage) for linkage in LINKAGES}
    rows = [
        (
            linkage,
            k,
            tree.cut(k).explained_variance(),
            tree.groups(k).tolist(),
            leaves.sizes,
            leaves.means.tolist(),
        )
        for linkage, tree in trees.items()
        for k in range(1, max_clusters + 1)
    ]
    leaf_fields = "leaf_clusters array<int>, leaf_sizes array<long>, leaf_means array<array<double>>"
    return create_local_df(
        spark, rows, f"linkage string, k int, r_squared double, {leaf_fields}"
    )


def dbscan_clusters(
    spark: SparkSession, data_dir: str, radius: float = 1.5, min_points: int = 10
) -> DataFrame:
    """Find density-connected clusters of any shape with DBSCAN, and label the remaining customers as noise."""
    return dbscan(
        read_table(spark, data_dir, CUSTOMER_FEATURES),
        CUSTOMER_KEY,
        FEATURES,
        radius,
        min_points,
    )


def mean_shift_bandwidth(
    spark: SparkSession,
    data_dir: str,
    quantiles: tuple[float, ...] = (0.2, 0.3),
    seed: int = SEED,
) -> DataFrame:
    """Estimate mean shift bandwidths as the typical k-th nearest neighbour distance, with k set by each quantile."""
    with PointSet.of(
        read_table(spark, data_dir, CUSTOMER_FEATURES), CUSTOMER_KEY, FEATURES
    ) as points:
        bandwidths = estimate_bandwidths(points, quantiles, seed)
    rows = [
        (quantile, neighbour_count(points.count, quantile), bandwidth)
        for quantile, bandwidth in zip(quantiles, bandwidths)
    ]
    return create_local_df(
        spark, rows, "quantile double, neighbour_count long, bandwidth double"
    )


def mean_shift_clusters(
    spark: SparkSession, data_dir: str, bandwidth: float = 4.25
) -> DataFrame:
    """Cluster customers around density modes with mean shift, which needs no preset number of clusters."""
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:
        model = mean_shift(points, bandwidth)
    return model.assign(features, distance="distance").select(
        CUSTOMER_KEY, "cluster_no", "distance"
    )


def compare_clustering_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster the same customers with k-means, Ward, DBSCAN and mean shift, and compare the results.

    Writes the ``model_comparison``, ``cluster_sizes`` and ``kmeans_ward_agreement`` reports. If mean shift
    finds no mode, it is listed with no clusters and null labels.
    """
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)

    def run_dbscan() -> tuple[DataFrame, SilhouetteScore]:
        labels = materialize(
            dbscan_clusters(spark, data_dir).select(CUSTOMER_KEY, "cluster_no")
        )
        return labels, score_labeling(
            features.join(labels, CUSTOMER_KEY),
            CUSTOMER_KEY,
            FEATURES,
            "cluster_no",
            seed,
            NOISE_LABEL,
        )

    (dbscan_labels, dbscan_score), (centroid_labels, scores) = run_in_parallel(
        spark, [run_dbscan, lambda: _fit_centroid_models(features, seed)]
    )
    rows = [
        (model, score.clusters, score.silhouette)
        for model, score in {**scores, "dbscan": dbscan_score}.items()
    ]
    comparison = create_local_df(
        spark, rows, "model string, clusters int, silhouette double"
    )
    labels = melt(centroid_labels, [CUSTOMER_KEY], list(scores), "model", "cluster_no")
    labels = labels.unionByName(dbscan_labels.withColumn("model", F.lit("dbscan")))
    reports = {
        "model_comparison": comparison,
        "cluster_sizes": labels.groupBy("model", "cluster_no").agg(
            F.count("*").alias("customers")
        ),
        "kmeans_ward_agreement": cross_tabulate(centroid_labels, "kmeans", "ward"),
    }
    OutputFolder(spark, output_dir).write(csv=reports)
    return labels.join(F.broadcast(comparison), "model").select(
        "model", CUSTOMER_KEY, "cluster_no", "clusters", "silhouette"
    )


def clustering_agreement(
    spark: SparkSession, data_dir: str, fine: int = 9, coarse: int = 7, seed: int = SEED
) -> DataFrame:
    """Cross-tabulate the labels of a fine k-means, a coarse k-means and a Ward cut to measure their agreement.

    A cluster with a ``share_of_a`` and a ``share_of_b`` near 1 is found by both models and safe to accept.
    """
    customers = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(customers, CUSTOMER_KEY, FEATURES) as points:
        micro_clusters = fit_micro_clusters(points, seed)
        models = [
            *fit_kmeans(points, [fine, coarse], seed, summary=micro_clusters),
            build_hierarchy(micro_clusters).cut(coarse),
        ]
    model_names = ("kmeans_fine", "kmeans_coarse", "ward")
    for name, model in zip(model_names, models):
        customers = model.by_size().assign(customers, name)

    pair_structs = F.array(
        *[
            F.struct(F.lit(a), F.lit(b), a, b).cast(_LABEL_PAIR_SCHEMA)
            for a, b in combinations(model_names, 2)
        ]
    )
    label_pairs = customers.select(F.inline(pair_structs))
    counts = label_pairs.groupBy(*label_pairs.columns).agg(
        F.count("*").alias("customers")
    )
    for side in "ab":
        cluster_size = F.sum("customers").over(
            Window.partitionBy("model_a", "model_b", f"cluster_{side}")
        )
        counts = counts.withColumn(
            f"share_of_{side}", F.col("customers") / cluster_size
        )
    return counts


def _assign_trial_labels(trial: ScalerTrial, customers: DataFrame) -> DataFrame:
    silhouette = F.lit(trial.silhouette).cast("double").alias("silhouette")
    return trial.partition.assign(trial.scaler.apply(customers)).select(
        CUSTOMER_KEY, "cluster_no", silhouette
    )


def _fit_centroid_models(
    features: DataFrame, seed: int
) -> tuple[DataFrame, dict[str, SilhouetteScore]]:
    """Fit the centroid-based models and return a label column and a silhouette score for each."""
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:

        def fit_kmeans_and_ward() -> dict[str, Partition]:
            micro_clusters = fit_micro_clusters(points, seed)
            (kmeans,) = fit_kmeans(points, [5], seed, summary=micro_clusters)
            return {
                "kmeans": kmeans.by_size(),
                "ward": build_hierarchy(micro_clusters).cut(4).by_size(),
            }

        def fit_mean_shift() -> dict[str, Partition]:
            try:
                return {
                    "mean_shift": mean_shift(
                        points, estimate_bandwidths(points, [0.2], seed)[0]
                    )
                }
            except NoModesError as exc:
                log.warning("Mean shift finds no cluster. %s", exc)
                return {"mean_shift": Partition.empty(points.features)}

        kmeans_ward_models, mean_shift_models = run_in_parallel(
            features.sparkSession, [fit_kmeans_and_ward, fit_mean_shift]
        )
        models = kmeans_ward_models | mean_shift_models
        silhouettes = score_partitions(points, list(models.values()), seed)
    scores = {}
    for (name, model), silhouette in zip(models.items(), silhouettes):
        features = model.assign(features, name)
        scores[name] = SilhouetteScore(
            points.count, np.count_nonzero(model.sizes), silhouette
        )
    return materialize(features.select(CUSTOMER_KEY, *models)), scores


def _build_ward_hierarchy(features: DataFrame, seed: int) -> Hierarchy:
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:
        return build_hierarchy(fit_micro_clusters(points, seed))
