"""Per-row silhouettes in linear time: score a sample against all rows, or all rows against a sample of each group."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches, materialize, collect_aggregates, spread
from aislewise.functions.numeric import as_vector
from aislewise.operators.clustering.silhouette_exact import exact_silhouettes
from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import top_per_group
from aislewise.operators.vectors.distances import iter_euclidean_distances
from aislewise.operators.vectors.points import Batch, vectors_to_matrix

log = logging.getLogger(__name__)

ALLOWED_ERROR = 0.02
MEMBERS_PER_GROUP = 8_192
MOST_MEMBERS = 1 << 18

_HASH_BUCKETS = 1 << 40
_ANCHORS_PER_STRATUM = 128
# Other rows may have larger errors than the anchors, so the anchors get only part of the error budget.
_ANCHOR_ERROR = ALLOWED_ERROR / 2

Estimator = Callable[[np.ndarray, np.ndarray], np.ndarray]


def estimate_silhouettes(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    members: int = MEMBERS_PER_GROUP,
) -> DataFrame:
    """Estimate each labelled row's ``silhouette`` from a sample that starts at about ``members`` rows per group.

    The row-to-member distance differs from the centroid-to-member distance by a bounded amount. The latter is
    averaged over the whole group and only the difference is sampled, which makes the estimate robust to outliers.
    Distances are exact for groups of up to ``members`` rows, and for all groups if the sample is too large to broadcast.

    The sample size doubles until the estimates for a set of anchor rows are well within :data:`ALLOWED_ERROR` of their
    exact silhouettes.
    """
    rows = df.dropna(subset=label)
    centroid = F.array(*map(F.avg, features)).alias("_centroid")
    groups_df = materialize(
        rows.groupBy(label).agg(
            F.count("*").alias("_size"), F.min(key).alias("_group"), centroid
        )
    )
    centroid_dist = F.sqrt(
        sum(
            (F.col(name) - F.col("_centroid")[i]) ** 2
            for i, name in enumerate(features)
        )
    )
    rows = join_lookup(rows, groups_df, [label]).withColumns(
        {"_vector": as_vector(features), "_offset": centroid_dist}
    )
    n_groups, max_group_size = collect_aggregates(
        groups_df, F.count("*"), F.max("_size")
    )
    sampling_key = (
        F.pmod(F.xxhash64(key), _HASH_BUCKETS) / _HASH_BUCKETS * F.col("_size")
    )
    evaluate_error = None
    while (
        n_groups > 1
        and (sample := rows.filter(sampling_key < members)).count() <= MOST_MEMBERS
    ):
        estimator = _build_estimator(rows, sample, key, len(features))
        error = 0.0
        if members < max_group_size:
            evaluate_error = evaluate_error or _build_error_evaluator(
                rows, key, features, members
            )
            error = evaluate_error(estimator)
        log.info(
            "With %d members per group, the anchors' silhouettes are off by at most %.4f.",
            members,
            error,
        )
        if error <= _ANCHOR_ERROR:
            scoring_df = spread(rows.select(key, label, "_vector", "_group"))
            return scoring_df.select(
                key,
                label,
                _silhouette_column(estimator, len(features)).alias("silhouette"),
            )
        members *= 2
    return exact_silhouettes(df, key, features, label).select(key, label, "silhouette")


def _build_estimator(
    rows: DataFrame, sample: DataFrame, key: str, width: int
) -> Estimator:
    """Build a function that estimates silhouettes from features and group IDs, using distances to ``sample``."""
    group_stats = (
        rows.groupBy("_group")
        .agg(F.count("*"), F.avg("_offset"))
        .toArrow()
        .sort_by("_group")
    )
    group_ids, sizes, mean_centroid_dists = (
        column.to_numpy() for column in group_stats.columns
    )
    sample = sample.select("_group", key, "_offset", "_vector").toArrow()
    sample = sample.sort_by([("_group", "ascending"), (key, "ascending")])
    sample_matrix = vectors_to_matrix(sample["_vector"], width)
    _, starts, counts = np.unique(
        sample["_group"], return_index=True, return_counts=True
    )
    corrections = (
        mean_centroid_dists
        - np.add.reduceat(sample["_offset"].to_numpy(), starts) / counts
    )
    corrections[counts == sizes] = 0.0

    def estimate(matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        group_idx = np.searchsorted(group_ids, labels)
        scores = np.zeros(len(matrix))
        for tile, distances in iter_euclidean_distances(matrix, sample_matrix):
            mean_dists = np.maximum(
                np.add.reduceat(distances, starts, axis=1) / counts + corrections, 0.0
            )
            intra_idx = (np.arange(len(mean_dists)), group_idx[tile])
            group_size = sizes[group_idx[tile]]
            intra_sum, mean_dists[intra_idx] = (
                mean_dists[intra_idx] * group_size,
                np.inf,
            )
            scores[tile] = _compute_silhouettes(
                intra_sum, group_size, mean_dists.min(axis=1)
            )
        return scores

    return estimate


def _silhouette_column(estimator: Estimator, width: int) -> Column:
    @F.arrow_udf("double")
    def score(vectors: pa.Array, labels: pa.Array) -> pa.Array:
        return pa.array(estimator(vectors_to_matrix(vectors, width), labels.to_numpy()))

    return score("_vector", "_group")


def _build_error_evaluator(
    rows: DataFrame, key: str, features: Sequence[str], members: int
) -> Callable[[Estimator], float]:
    """Build a function that returns an estimator's maximum absolute error on a stratified set of anchor rows.

    The anchors are random rows plus the rows nearest to and farthest from their centroid. Each group with more than
    ``members`` rows is its own stratum, and the smaller groups share one.
    """
    strata_df = rows.withColumn(
        "_stratum", F.when(F.col("_size") > members, F.col("_group"))
    )
    sort_orders = F.xxhash64(F.lit("anchor"), key), F.asc("_offset"), F.desc("_offset")
    anchors_df = union_all(
        [
            top_per_group(
                strata_df, ["_stratum"], [order, key], _ANCHORS_PER_STRATUM, "_no"
            )
            for order in sort_orders
        ]
    )
    table = anchors_df.select(key, "_group", "_vector").toArrow()
    matrix = vectors_to_matrix(table["_vector"], len(features))
    labels = table["_group"].to_numpy()
    anchors = Batch(table[key].to_numpy(), matrix, labels[:, None])
    exact_scores = build_distributed_scorer(
        rows, key, features, F.col("_group").cast("long")
    )(anchors)
    return lambda estimator: float(
        np.abs(estimator(matrix, labels) - exact_scores).max()
    )


def build_distributed_scorer(
    df: DataFrame, key: str, features: Sequence[str], group: Column
) -> Callable[[Batch], np.ndarray]:
    """Build a function that computes exact silhouettes for anchor rows, keeping per-``group`` aggregates in Spark.

    Rows are sorted by group, so most groups fall within a single batch. Of those, a task emits only each anchor's
    own group and its nearest other group.
    """
    vectors_df = df.select(
        key, group.alias("group"), as_vector(features).alias("vector")
    )
    with_sizes_df = join_lookup(
        vectors_df,
        materialize(vectors_df.groupBy("group").agg(F.count("*").alias("size"))),
        ["group"],
    )
    sorted_df = materialize(
        with_sizes_df.repartitionByRange("group", key).sortWithinPartitions("group")
    )

    def score(anchors: Batch) -> np.ndarray:
        def compute_partial_sums(batches: ArrowBatches) -> ArrowBatches:
            for batch in batches:
                group_ids, starts, counts = np.unique(
                    batch["group"], return_index=True, return_counts=True
                )
                sizes = batch["size"].to_numpy()[starts]
                for tile, distances in iter_euclidean_distances(
                    anchors.matrix, vectors_to_matrix(batch["vector"], len(features))
                ):
                    totals = np.add.reduceat(distances, starts, axis=1)
                    is_own_group = anchors.labels[tile] == group_ids
                    emit_mask = is_own_group | (counts < sizes)
                    emit_mask[
                        np.arange(len(is_own_group)),
                        np.where(emit_mask, np.inf, totals / sizes).argmin(axis=1),
                    ] = True
                    anchor_idx, group_idx = np.nonzero(emit_mask)
                    columns = [
                        anchor_idx + tile.start,
                        group_ids[group_idx],
                        is_own_group[emit_mask],
                        sizes[group_idx],
                        totals[emit_mask],
                    ]
                    yield pa.record_batch(
                        columns, ["anchor", "group", "own", "size", "total"]
                    )

        partial_sums_df = sorted_df.mapInArrow(
            compute_partial_sums,
            "anchor long, group long, own boolean, size long, total double",
        )
        sums_df = partial_sums_df.groupBy("anchor", "group", "own", "size").agg(
            F.sum("total").alias("total")
        )
        is_own_group = F.col("own")
        total = F.col("total")
        size = F.col("size")
        aggregates = (
            F.max(F.when(is_own_group, total)),
            F.max(F.when(is_own_group, size)),
            F.min(F.when(~is_own_group, total / size)),
        )
        table = sums_df.groupBy("anchor").agg(*aggregates).toArrow().sort_by("anchor")
        return _compute_silhouettes(
            *(column.to_numpy() for column in table.columns[1:])
        )

    return score


def _compute_silhouettes(
    intra_sum: np.ndarray, group_size: np.ndarray, inter_dist: np.ndarray
) -> np.ndarray:
    intra_dist = intra_sum / np.maximum(group_size - 1, 1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(intra_dist)),
        where=(max_dist > 0) & (group_size > 1),
    )
