"""Exact density-based clustering (DBSCAN) that avoids enumerating neighbour pairs in dense regions.

The search for a point stops as soon as it has enough neighbours to be a core point. Non-core points have few
neighbours by definition, so theirs can be collected. Clusters are the connected components of the core points.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.joins import join_lookup
from aislewise.operators.neighbours.block import (
    Block,
    find_leaves_in_radius,
    collect_lists_by_row,
    concat_array_tuples,
)
from aislewise.operators.neighbours.chains import find_radius_components
from aislewise.operators.neighbours.index import RegionIndex
from aislewise.operators.vectors.distances import sparse_nonzero, iter_radius_masks

NOISE_LABEL = -1
_NEIGHBOURS_SCHEMA = "id long, seen long, neighbours array<long>"


def classify_points(
    df: DataFrame, key: str, columns: Sequence[str], radius: float, min_points: int
) -> DataFrame:
    """Return each point's ``point_kind`` without the cost of building clusters.

    A point is ``core`` if at least ``min_points`` points, including itself, lie within ``radius``. Otherwise it is
    ``border`` if one of its neighbours is a core point, and ``noise`` if none is.
    """
    index = RegionIndex.build(df, key, columns, copies=min_points)
    non_core = _find_non_core_points(index, radius, min_points)
    edges_to_core = _explode_neighbours(non_core).join(
        non_core.select(F.col("id").alias("neighbour")), "neighbour", "left_anti"
    )
    border_points = (
        edges_to_core.select("id").distinct().withColumn("_border", F.lit(True))
    )
    kind = (
        F.when(F.col("neighbours").isNull(), "core")
        .when(F.col("_border"), "border")
        .otherwise("noise")
    )
    all_points = index.members.select("id").join(
        non_core.join(border_points, "id", "left"), "id", "left"
    )
    return index.with_surplus_copies(
        all_points.select("id", kind.alias("point_kind"))
    ).withColumnRenamed("id", key)


def dbscan(
    df: DataFrame, key: str, columns: Sequence[str], radius: float, min_points: int
) -> DataFrame:
    """Return each point's ``point_kind`` and ``cluster_no``, which is :data:`NOISE_LABEL` for noise.

    Clusters are numbered from 0 by their smallest core key. A border point reachable from several clusters is
    assigned to the lowest-numbered one, so the result does not depend on row order.
    """
    index = RegionIndex.build(df, key, columns, copies=min_points)
    non_core = _find_non_core_points(index, radius, min_points)
    core_labels = materialize(
        find_radius_components(
            index.without(non_core.select("id")), radius, "cluster_no"
        )
    )
    neighbour_labels = join_lookup(
        _explode_neighbours(non_core),
        core_labels.withColumnRenamed("id", "neighbour"),
        ["neighbour"],
        "left",
    )
    min_cluster = F.min("cluster_no")
    non_core_labels = neighbour_labels.groupBy("id").agg(
        F.when(min_cluster.isNull(), "noise").otherwise("border").alias("point_kind"),
        F.coalesce(min_cluster, F.lit(NOISE_LABEL)).alias("cluster_no"),
    )
    all_labels = non_core_labels.unionByName(
        core_labels.withColumn("point_kind", F.lit("core"))
    )
    return index.with_surplus_copies(all_labels).withColumnRenamed("id", key)


def _find_non_core_points(
    index: RegionIndex, radius: float, min_points: int
) -> DataFrame:
    """Return the non-core points, each with the complete list of its ``neighbours``."""
    extents = index.extents

    def search_local_region(block: Block, rows: pa.Table) -> dict[str, Any]:
        counts, neighbours = _count_neighbours(block, block.vectors, radius, min_points)
        unresolved = np.flatnonzero(counts < min_points)
        leaves = find_leaves_in_radius(
            extents, block.vectors[unresolved], np.full(len(unresolved), radius)
        )
        passthrough = {
            name: rows[name].take(unresolved) for name in ("id", "vector", "region")
        }
        return {
            **passthrough,
            "seen": counts[unresolved],
            "neighbours": neighbours.take(unresolved),
            "leaves": leaves,
        }

    def search_remote_region(block: Block, queries: pa.Table) -> dict[str, Any]:
        counts, neighbours = _count_neighbours(
            block, block.vectors_of(queries), radius, min_points
        )
        return {"id": queries["id"], "seen": counts, "neighbours": neighbours}

    local_matches = materialize(
        index.at_home(
            search_local_region,
            f"{_NEIGHBOURS_SCHEMA}, vector array<double>, region long, leaves array<long>",
        )
    )
    remote_matches = index.visit(
        index.onward(local_matches.drop("seen", "neighbours")),
        search_remote_region,
        _NEIGHBOURS_SCHEMA,
    ).filter("seen > 0")
    grouped = remote_matches.unionByName(
        local_matches.select(*remote_matches.columns)
    ).groupBy("id")
    totals = grouped.agg(
        F.sum("seen").alias("seen"),
        F.flatten(F.collect_list("neighbours")).alias("neighbours"),
    )
    return materialize(totals.filter(F.col("seen") < min_points).drop("seen"))


def _count_neighbours(
    block: Block, vectors: np.ndarray, radius: float, min_points: int
) -> tuple[np.ndarray, pa.Array]:
    """Return the count and IDs of each vector's neighbours within ``radius``, complete only below ``min_points``."""
    counts = np.zeros(len(vectors), np.int64)
    search_radii = np.full(len(vectors), float(radius))
    pairs = []
    for leaf, query_rows in block.tour(
        vectors, search_radii, block.extents.tree.leaves_of(vectors)
    ):
        leaf_rows = block.leaves[leaf]
        for tile, mask in iter_radius_masks(
            vectors[query_rows], block.vectors[leaf_rows], radius
        ):
            counts[query_rows[tile]] += mask.sum(axis=1, dtype=np.int32)
            unresolved = counts[query_rows[tile]] < min_points
            query_idx, neighbour_idx = sparse_nonzero(mask[unresolved])
            pairs.append(
                (
                    query_rows[tile][unresolved][query_idx],
                    block.ids[leaf_rows[neighbour_idx]],
                )
            )
            search_radii[query_rows[tile][~unresolved]] = np.nan
    return counts, collect_lists_by_row(
        len(vectors), *concat_array_tuples(pairs, np.int64, np.int64)
    )


def _explode_neighbours(non_core: DataFrame) -> DataFrame:
    return non_core.select("id", F.explode("neighbours").alias("neighbour"))
