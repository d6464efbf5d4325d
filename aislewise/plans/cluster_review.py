"""Diagnostics for a newly fitted clustering, before its labels are persisted."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, materialize
from aislewise.functions.numeric import as_vector
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.silhouette_rows import estimate_silhouettes
from aislewise.operators.distributions import box_plots
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import with_group_row_number
from aislewise.operators.segments import find_extreme_features, profile_groups
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.settings import CUSTOMER_KEY, SEED
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import CUSTOMER_FEATURES, FEATURES

log = logging.getLogger(__name__)

DEMOGRAPHICS = ("customer_age", "tenure", "typical_hour", "total_children", "is_male")


def review_clusters(
    customers: DataFrame,
    label_col: str,
    feature_cols: Sequence[str],
    chosen_cols: Sequence[str],
    output: OutputFolder,
) -> DataFrame:
    """Return each customer's silhouette and outlier features, with their cluster's extreme features and means.

    ``label_col`` may come from any clustering. Means cover ``chosen_cols``; those not in ``feature_cols`` are skipped
    with a warning. Writes ``silhouette_curves``, ``mean_silhouette``, ``box_plots`` and ``cluster_profile``.
    """
    available_cols = [name for name in chosen_cols if name in feature_cols]
    if missing_cols := [name for name in chosen_cols if name not in feature_cols]:
        log.warning(
            "Skipping features that the table lacks: %s", ", ".join(missing_cols)
        )

    customers = materialize(
        customers.select(CUSTOMER_KEY, label_col, *feature_cols).dropna(
            subset=label_col
        )
    )
    tasks = [
        lambda: materialize(
            estimate_silhouettes(customers, CUSTOMER_KEY, feature_cols, label_col)
        ),
        lambda: materialize(box_plots(customers, feature_cols, [label_col])),
        lambda: profile_groups(customers, label_col, feature_cols),
    ]
    scores, box_stats, profile = run_in_parallel(customers.sparkSession, tasks)
    tables = {
        "silhouette_curves": with_group_row_number(
            scores, [label_col], ["silhouette", CUSTOMER_KEY]
        ),
        "mean_silhouette": scores.agg(F.avg("silhouette").alias("mean_silhouette")),
        "box_plots": box_stats,
        "cluster_profile": profile,
    }
    output.write(parquet=tables)

    def is_outlier(name: Column, index: Column) -> Column:
        value = as_vector(feature_cols)[index]
        q1 = F.col("_boxes")[name]["q1"]
        q3 = F.col("_boxes")[name]["q3"]
        return F.greatest(q1 - value, value - q3) > 1.5 * (q3 - q1) + 1e-9

    quartiles = F.map_from_entries(
        F.collect_list(F.struct("column_name", F.struct("q1", "q3")))
    ).alias("_boxes")
    chosen_names = F.lit(available_cols).cast("array<string>").alias("chosen_features")
    means = profile.select(
        label_col, chosen_names, as_vector(available_cols).alias("chosen_means")
    )
    summary = find_extreme_features(profile, label_col, feature_cols, 5).join(
        means, label_col
    )
    enriched = join_lookup(
        customers,
        materialize(
            summary.join(box_stats.groupBy(label_col).agg(quartiles), label_col)
        ),
        [label_col],
    )
    outlier_features = F.filter(F.lit(list(feature_cols)), is_outlier).alias(
        "flier_features"
    )
    return enriched.join(scores.drop(label_col), CUSTOMER_KEY).select(
        CUSTOMER_KEY, label_col, "silhouette", outlier_features, *summary.columns[1:]
    )


def fitted_cluster_review(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    clusters: int = 5,
    chosen: tuple[str, ...] = DEMOGRAPHICS,
    seed: int = SEED,
) -> DataFrame:
    """Fit k-means and report silhouettes, outliers, top features and cluster means of the ``chosen`` features."""
    features = read_table(spark, data_dir, CUSTOMER_FEATURES)
    with PointSet.of(features, CUSTOMER_KEY, FEATURES) as points:
        model = fit_kmeans(points, [clusters], seed)[0].by_size()
    return review_clusters(
        model.assign(features),
        "cluster_no",
        FEATURES,
        chosen,
        OutputFolder(spark, output_dir),
    )
