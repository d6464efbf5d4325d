"""Connected components of the radius neighbour graph.

A *local component* is a set of rows connected within one region, identified by its smallest id, its ``node``. Across
regions, only one edge per pair of local components is kept. In dense data a row is close to many regions, so a few
probe rows link those first, and the other rows are replicated only to regions that may still be disconnected.
"""

from __future__ import annotations

from dataclasses import replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.components import connected_components, union_sets
from aislewise.operators.neighbours.block import Block, find_leaves_in_radius
from aislewise.operators.neighbours.index import RegionIndex
from aislewise.operators.ranking import with_position
from aislewise.operators.vectors.distances import sparse_nonzero, iter_radius_masks
from aislewise.operators.vectors.points import vectors_to_matrix

# Up to this many regions, the probe pass costs more than the replication it avoids.
REGIONS_WITHOUT_SCOUTS = 24

_PROBE_ROWS_PER_REGION = 8
_ROWS_PER_LINKING_STEP = 16


def find_radius_components(index: RegionIndex, radius: float, group: str) -> DataFrame:
    """Return each member's ``id`` and component number in ``group``, connecting rows at most ``radius`` apart.

    Components are numbered from 0 in order of their smallest id.
    """
    rows = materialize(_find_local_components(index, radius))
    components = connected_components(
        _find_cross_region_edges(replace(index, members=rows), radius)
    )
    node_components = materialize(
        _with_component(rows, components).select("node", "component")
    )
    ranked_components = with_position(
        node_components.groupBy("component").agg(F.min("node").alias("_first")),
        ["_first"],
    )
    labels = node_components.join(ranked_components, "component").select(
        "node", (F.col("position") - 1).cast("int").alias(group)
    )
    return rows.join(labels, "node").select("id", group)


def _find_local_components(index: RegionIndex, radius: float) -> DataFrame:
    """Assign each member a ``node``, flagging each region's largest component and a few of its rows as probes."""

    def label_components(block: Block, rows: pa.Table) -> dict[str, Any]:
        nodes = block.ids.copy()
        for leaf_rows in block.leaves.values():
            singletons = np.arange(len(leaf_rows))
            vectors = block.vectors[leaf_rows]
            nodes[leaf_rows] = block.ids[
                leaf_rows[
                    _union_within_radius(
                        singletons, vectors, singletons, vectors, singletons, radius
                    )
                ]
            ]
        leaf_components, root_nodes = _link_local_components(
            block, nodes, block.vectors, nodes, radius
        )
        nodes = root_nodes[np.searchsorted(leaf_components, nodes)]

        unique_nodes, sizes = np.unique(nodes, return_counts=True)
        is_main = nodes == unique_nodes[sizes.argmax()]
        is_probe = np.zeros(len(nodes), bool)
        is_probe[
            np.flatnonzero(is_main)[:: sizes.max() // _PROBE_ROWS_PER_REGION + 1]
        ] = True
        passthrough_columns = {name: rows[name] for name in ("id", "vector", "region")}
        return {
            **passthrough_columns,
            "node": nodes,
            "is_main": is_main,
            "is_scout": is_probe,
        }

    schema = "id long, vector array<double>, region long, node long, is_main boolean, is_scout boolean"
    return index.at_home(label_components, schema)


def _find_cross_region_edges(index: RegionIndex, radius: float) -> DataFrame:
    """Return enough ``(left, right)`` edges between nodes to merge all connected local components."""

    def link_block(block: Block, queries: pa.Table) -> dict[str, Any]:
        target_nodes = block.rows["node"].to_numpy()
        query_nodes = queries["node"].to_numpy()
        nodes, root_nodes = _link_local_components(
            block, target_nodes, block.vectors_of(queries), query_nodes, radius
        )
        return {"left": nodes, "right": root_nodes}

    def find_edges(rows: DataFrame, components: np.ndarray) -> DataFrame:
        return index.visit(
            _replicate_to_candidate_regions(index, rows, radius, components),
            link_block,
            "left long, right long",
        )

    rows = index.members
    components = np.arange(len(index.extents.tree.child) * index.regions_per_leaf)
    if len(index.regions()) <= REGIONS_WITHOUT_SCOUTS:
        return find_edges(rows, components)

    probe_edges = materialize(find_edges(rows.filter("is_scout"), components))
    main_components = _with_component(
        rows.filter("is_main"), connected_components(probe_edges)
    ).select("region", "component")
    regions, component_ids = (
        column.to_numpy() for column in main_components.toArrow().columns
    )
    components[regions] = component_ids
    return probe_edges.union(find_edges(rows, components))


def _replicate_to_candidate_regions(
    index: RegionIndex, rows: DataFrame, radius: float, components: np.ndarray
) -> DataFrame:
    """Replicate ``rows`` to the regions where they may add an edge, given each region's main component.

    Rows outside their region's main (largest) local component go to every region within the radius. Rows inside it
    therefore only need to check other main components: those of higher-numbered regions not yet connected to it.
    """
    extents = index.extents
    regions = index.regions()
    num_dims = len(index.spread)
    min_component, max_component = extents.tree.ranges(
        regions // index.regions_per_leaf, components[regions]
    )

    @F.arrow_udf("array<long>")
    def find_candidate_leaves(
        vectors: pa.Array, home_regions: pa.Array, is_main: pa.Array
    ) -> pa.Array:
        home_component = components[home_regions.to_numpy()]
        outside_main = ~is_main.to_numpy(zero_copy_only=False)

        def may_be_disconnected(node: int, idx: np.ndarray) -> np.ndarray:
            return (
                outside_main[idx]
                | (home_component[idx] != min_component[node])
                | (home_component[idx] != max_component[node])
            )

        return find_leaves_in_radius(
            extents,
            vectors_to_matrix(vectors, num_dims),
            np.full(len(home_component), radius),
            may_be_disconnected,
        )

    routed = rows.withColumn(
        "leaves", find_candidate_leaves("vector", "region", "is_main")
    )
    return index.onward(materialize(routed)).filter(
        ~F.col("is_main") | (F.col("region") > F.col("home"))
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Return each local component's root row with its global ``component``, or its own node if it has no edges."""
    root_rows = rows.filter(F.col("id") == F.col("node")).join(
        components, "node", "left"
    )
    return root_rows.withColumn("component", F.coalesce("component", "node"))


def _link_local_components(
    block: Block,
    target_nodes: np.ndarray,
    vectors: np.ndarray,
    query_nodes: np.ndarray,
    radius: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct target and query nodes, and the smallest node each is connected to."""
    nodes, inverse = np.unique(
        np.concatenate([target_nodes, query_nodes]), return_inverse=True
    )
    (target_sets, query_sets), roots = np.split(
        inverse, [len(target_nodes)]
    ), np.arange(len(nodes))
    for leaf, query_idx in block.extents.leaves_in_reach(
        vectors, np.full(len(vectors), radius)
    ):
        target_idx = block.leaves[leaf]
        roots = _union_within_radius(
            roots,
            vectors[query_idx],
            query_sets[query_idx],
            block.vectors[target_idx],
            target_sets[target_idx],
            radius,
        )
        if not roots.any():
            break
    return nodes, nodes[roots]


def _union_within_radius(
    roots: np.ndarray,
    queries: np.ndarray,
    query_sets: np.ndarray,
    targets: np.ndarray,
    target_sets: np.ndarray,
    radius: float,
) -> np.ndarray:
    """Union the sets of every query and target within ``radius`` of each other and return the updated ``roots``.

    In dense areas one set soon contains nearly all targets, so comparisons within that set are skipped.
    """
    start, batch_size = 0, _ROWS_PER_LINKING_STEP
    order = np.random.default_rng(0).permutation(len(queries))
    while start < len(queries):
        batch = order[start : start + batch_size]
        start = start + batch_size
        batch_size = 4 * batch_size
        largest_set = np.bincount(roots[target_sets]).argmax()
        in_largest = roots[query_sets[batch]] == largest_set
        outside_targets = np.flatnonzero(roots[target_sets] != largest_set)
        for query_idx, target_idx in (
            (batch[in_largest], outside_targets),
            (batch[~in_largest], np.arange(len(targets))),
        ):
            if len(query_idx) and len(target_idx):
                for tile, mask in iter_radius_masks(
                    queries[query_idx], targets[target_idx], radius
                ):
                    query_pos, target_pos = sparse_nonzero(mask)
                    roots = union_sets(
                        roots,
                        query_sets[query_idx[tile]][query_pos],
                        target_sets[target_idx][target_pos],
                    )
    return roots
