"""Connected components of an undirected graph."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize
from aislewise.operators.joins import join_lookup

EDGES_PER_TASK = 1_000_000

_COMPONENTS_SCHEMA = "node long, component long"


def connected_components(
    edges: DataFrame, depth: int = 0, finish_in_task: bool = True
) -> DataFrame:
    """Label every ``node`` in the ``(left, right)`` edge list with its ``component``, identified by a member node.

    While the graph is too large for one task, it is contracted by merging each node into its lowest-hash neighbour.
    This shrinks any graph by a constant factor, so even a long chain needs only a logarithmic number of rounds.
    If ``finish_in_task`` is false, contraction continues until no edges remain, and no task ever holds the whole graph.
    """
    canonical_edges = edges.select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    edges = materialize(
        canonical_edges.filter(F.col("left") < F.col("right")).distinct()
    )
    if finish_in_task and edges.count() <= EDGES_PER_TASK:
        return edges.groupBy(F.lit(0).alias("_all")).applyInArrow(
            _solve, _COMPONENTS_SCHEMA
        )
    if edges.isEmpty():
        return create_local_df(edges.sparkSession, [], _COMPONENTS_SCHEMA)

    incident_edges = edges.select(
        F.explode(F.array("left", "right")).alias("node"), "left", "right"
    )
    priorities = [
        F.struct(
            F.xxhash64(F.lit(depth), endpoint).alias("lot"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in edges.columns
    ]
    leaders_df = materialize(
        incident_edges.groupBy("node").agg(
            F.min(F.least(*priorities))["node"].alias("leader")
        )
    )
    for endpoint in ("left", "right"):
        joined_df = join_lookup(
            edges, leaders_df.withColumnRenamed("node", endpoint), [endpoint]
        )
        edges = joined_df.drop(endpoint).withColumnRenamed("leader", endpoint)
    leader_components_df = materialize(
        connected_components(edges, depth + 1, finish_in_task).withColumnRenamed(
            "node", "leader"
        )
    )
    resolved_df = join_lookup(leaders_df, leader_components_df, ["leader"], "left")
    return resolved_df.select(
        "node", F.coalesce("component", "leader").alias("component")
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of ``left[i]`` and ``right[i]``; ``roots`` maps each index to the lowest in its set."""
    roots = roots.copy()
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _solve(edges: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        [edges["left"].to_numpy(), edges["right"].to_numpy()], return_inverse=True
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[
                union_sets(np.arange(len(nodes)), *endpoints.reshape(2, -1))
            ],
        }
    )
