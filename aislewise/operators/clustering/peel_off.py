"""Peel-off segmentation: cluster, accept the most compact clusters as segments, and recluster the remaining rows."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.functions.codes import recode
from aislewise.operators.clustering.hierarchy import build_hierarchy
from aislewise.operators.clustering.kmeans import fit_kmeans
from aislewise.operators.clustering.partition import Partition, fit_micro_clusters
from aislewise.operators.columns import union_all
from aislewise.operators.vectors.points import PointSet


class PeelOffStep(NamedTuple):
    """Settings for one step: the clustering method, the number of clusters, and how many of them to accept."""

    method: Literal["ward", "kmeans"]
    clusters: int
    accept: int


class PeelOffResult(NamedTuple):
    """``assignments`` has one row per input row; ``centroids`` has one row per step and cluster."""

    assignments: DataFrame
    centroids: DataFrame


def peel_off(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    steps: Sequence[PeelOffStep],
    seed: int,
) -> PeelOffResult:
    """Label each row with a 1-based ``segment_no``, the step that accepted it and its cluster in each step until then.

    Clusters with the lowest within-cluster sum of squares are accepted first because they gain the least from another
    split, so later steps focus on the heterogeneous ones. The last step must accept all of its clusters.
    """
    if steps[-1].accept < steps[-1].clusters:
        raise ValueError(
            "The last step must accept all of its clusters, or some rows get no segment."
        )

    remaining_df, assignment_dfs, centroid_dfs, next_segment_no = (
        df.select(key, *features),
        [],
        [],
        1,
    )
    for step_no, step in enumerate(steps, start=1):
        with PointSet.of(remaining_df, key, features) as points:
            partition = _cluster(points, step, seed).by_size()
        accepted_clusters = np.sort(
            np.argsort(partition.scatter, kind="stable")[: step.accept]
        ).tolist()
        segment_by_cluster = {
            cluster: next_segment_no + offset
            for offset, cluster in enumerate(accepted_clusters)
        }
        next_segment_no += step.accept

        clustered_df = materialize(partition.assign(remaining_df, f"cluster_{step_no}"))
        segment = recode(F.col(f"cluster_{step_no}"), segment_by_cluster).cast("int")
        accepted_df = clustered_df.filter(segment.isNotNull()).drop(*features)
        assignment_dfs.append(
            accepted_df.withColumns(
                {"accepted_round": F.lit(step_no), "segment_no": segment}
            )
        )
        remaining_df = clustered_df.filter(segment.isNull())

        step_columns = {
            "step_no": F.lit(step_no),
            "segment_no": recode(F.col("cluster_no"), segment_by_cluster).cast("int"),
        }
        centroid_dfs.append(
            partition.centroid_table(df.sparkSession).withColumns(step_columns)
        )
    return PeelOffResult(union_all(reversed(assignment_dfs)), union_all(centroid_dfs))


def _cluster(points: PointSet, step: PeelOffStep, seed: int) -> Partition:
    if step.method == "kmeans":
        return fit_kmeans(points, [step.clusters], seed)[0]
    return build_hierarchy(fit_micro_clusters(points, seed), step.method).cut(
        step.clusters
    )
