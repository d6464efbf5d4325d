"""Random forest feature importances, which measure how well each feature separates the classes of a label.

Fully grown trees are as large as the table, so the forest is never materialised. Large nodes are split using
histograms that Spark aggregates over all row blocks, in one pass per level for all trees. Once a node is small enough,
its rows are shuffled to one task, which grows the full subtree and returns only each feature's impurity decrease.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    ArrowBatches,
    block_count,
    materialize,
    compute_task_count,
)
from aislewise.functions.numeric import as_vector
from aislewise.operators.clustering.gini import (
    NUM_BINS,
    find_best_splits,
    compute_bin_edges,
    compute_histograms,
    compute_subtree_impurity_decreases,
)
from aislewise.operators.encoding import build_category_index
from aislewise.operators.joins import join_lookup
from aislewise.operators.vectors.points import vectors_to_matrix

MOST_ROWS_PER_SUBTREE = 524_288

_BIN_EDGE_SAMPLE_SIZE = 10_000

# Map a random 16-bit integer to a Poisson(1) count: the number of times a row appears in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_BOOTSTRAP_COUNT_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)


class _Node(NamedTuple):
    """A tree node, identified by its ``path`` of (feature, threshold bin, is right child) steps from the root.

    ``ruled_out`` is the number of features skipped because they are constant within the node.
    """

    tree: int
    path: tuple[tuple[int, int, bool], ...] = ()
    ruled_out: int = 0


class _RandomForest(NamedTuple):
    """A forest that considers ``tried`` of ``width`` features per split. All randomness derives from ``seed``."""

    seed: int
    width: int
    tried: int

    def random(self, node: _Node) -> np.random.Generator:
        return np.random.default_rng(
            [self.seed, node.tree, 1, *(1 + is_right for _, _, is_right in node.path)]
        )

    def candidates(self, node: _Node) -> np.ndarray:
        return self.random(node).permutation(self.width)[node.ruled_out :][: self.tried]

    def members(self, blocks: ArrowBatches, nodes: Sequence[_Node]) -> Iterator[tuple]:
        """Yield the rows of each block that belong to each of ``nodes``, which must be sorted.

        Each item is (node index, block bins, row indices, class labels, bootstrap sample weights).
        """
        for block in [block for batch in blocks for block in batch.to_pylist()]:
            bins = np.frombuffer(block["bins"], np.uint8).reshape(self.width, -1)
            groups = np.frombuffer(block["groups"], np.int32)
            previous_node = _Node(-1)
            for node_index, node in enumerate(nodes):
                if node.tree != previous_node.tree:
                    rng = np.random.default_rng(
                        [self.seed, node.tree, 0, block["block"]]
                    )
                    sample_weights = _BOOTSTRAP_COUNT_LOOKUP.take(
                        rng.integers(1 << 16, size=len(groups), dtype=np.uint16)
                    )
                    row_stack = [np.flatnonzero(sample_weights > 0)]
                while (
                    node.path[: len(row_stack) - 1]
                    != previous_node.path[: len(row_stack) - 1]
                ):
                    row_stack.pop()
                for feature, threshold, is_right in node.path[len(row_stack) - 1 :]:
                    row_stack.append(
                        row_stack[-1].compress(
                            (bins[feature].take(row_stack[-1]) > threshold) == is_right
                        )
                    )
                rows, previous_node = row_stack[-1], node
                if len(rows):
                    yield node_index, bins, rows, groups.take(
                        rows
                    ), sample_weights.take(rows)


def compute_feature_importances(
    df: DataFrame,
    key: str,
    features: Sequence[str],
    label: str,
    seed: int,
    trees: int = 100,
) -> dict[str, float]:
    """Return each feature's normalised Gini importance, averaged over the trees; all 0 if there is only one class.

    Each tree is fully grown on a bootstrap sample of the labelled rows and considers ``isqrt(len(features))`` features
    per split. Rows are partitioned and sorted by ``key``, so the result is deterministic for a given seed.
    """
    labelled_df = df.dropna(subset=label).select(key, as_vector(features), label)
    labelled_df = materialize(labelled_df.toDF("id", "vector", "label"))
    label_index_df = build_category_index(labelled_df, "label", "group")
    if label_index_df.count() < 2:
        return dict.fromkeys(features, 0.0)

    num_rows = labelled_df.count()
    forest = _RandomForest(seed % 2**64, len(features), math.isqrt(len(features)))
    encoded_df = join_lookup(labelled_df, label_index_df, ["label"]).select(
        "id", "vector", F.col("group").cast("int")
    )
    blocks_df = _build_binned_blocks(encoded_df, num_rows, forest.width)
    decreases = np.zeros((trees, forest.width))
    small_node_sizes = {}
    node_sizes = {_Node(tree): num_rows for tree in range(trees)}
    while node_sizes:
        small_node_sizes |= {
            node: size
            for node, size in node_sizes.items()
            if size <= MOST_ROWS_PER_SUBTREE
        }
        large_nodes = sorted(node_sizes.keys() - small_node_sizes.keys())
        node_sizes = (
            _split_large_nodes(blocks_df, forest, large_nodes, decreases)
            if large_nodes
            else {}
        )
    if small_node_sizes:
        _grow_small_nodes(blocks_df, forest, small_node_sizes, decreases)

    tree_totals = decreases.sum(axis=1, keepdims=True)
    importances = (decreases / np.where(tree_totals, tree_totals, 1.0)).sum(axis=0)
    return dict(zip(features, (importances / (importances.sum() or 1.0)).tolist()))


def _build_binned_blocks(rows: DataFrame, count: int, width: int) -> DataFrame:
    """Bin the features and pack each partition into one ``block`` row of ``groups`` and feature-major ``bins``."""
    sample = (
        rows.orderBy(F.xxhash64("id", "vector")).limit(_BIN_EDGE_SAMPLE_SIZE).toArrow()
    )
    bin_edges = [
        compute_bin_edges(values)
        for values in vectors_to_matrix(sample["vector"], width).T
    ]

    def pack_block(batches: ArrowBatches) -> ArrowBatches:
        bins, groups = [], []
        for batch in batches:
            matrix = vectors_to_matrix(batch["vector"], width)
            block_id = batch["block"][:1]
            if np.isnan(matrix).any():
                raise ValueError(
                    "Features must be filled; impute or drop the other rows first."
                )
            bins.append(
                np.array(list(map(np.searchsorted, bin_edges, matrix.T)), np.uint8)
            )
            groups.append(batch["group"].to_numpy().tobytes())
        if bins:
            yield pa.record_batch(
                {
                    "block": block_id,
                    "bins": [np.hstack(bins).tobytes()],
                    "groups": [b"".join(groups)],
                }
            )

    partitioned_df = rows.repartition(
        block_count(count, 5_000, 500_000), "id"
    ).sortWithinPartitions(*rows.columns)
    with_block_id_df = partitioned_df.withColumn("block", F.spark_partition_id())
    return materialize(
        with_block_id_df.mapInArrow(pack_block, "block int, bins binary, groups binary")
    )


def _split_large_nodes(
    blocks_df: DataFrame,
    forest: _RandomForest,
    nodes: Sequence[_Node],
    decreases: np.ndarray,
) -> dict[_Node, int]:
    """Split ``nodes`` once, updating ``decreases`` in place. Return the nodes to process next and their sizes."""

    def compute_partial_histograms(batches: ArrowBatches) -> ArrowBatches:
        for node_index, bins, rows, groups, sample_weights in forest.members(
            batches, nodes
        ):
            is_present = np.bincount(groups) > 0
            slots = (np.cumsum(is_present) - 1).take(groups)
            candidate_bins = (
                bins[feature].take(rows)
                for feature in forest.candidates(nodes[node_index])
            )
            counts = np.column_stack(
                [
                    np.flatnonzero(is_present),
                    *compute_histograms(candidate_bins, slots, sample_weights),
                ]
            ).astype(np.int32)
            yield pa.record_batch({"node": [node_index], "counts": [counts.tobytes()]})

    def select_split(histograms: pa.Table) -> pa.Table:
        num_columns = (
            1 + len(forest.candidates(nodes[histograms["node"][0].as_py()])) * NUM_BINS
        )
        partial_counts = np.frombuffer(
            b"".join(histograms["counts"].to_pylist()), np.int32
        ).reshape(-1, num_columns)
        classes, slots = np.unique(partial_counts[:, 0], return_inverse=True)
        counts = np.zeros((len(classes), num_columns - 1))
        np.add.at(counts, slots, partial_counts[:, 1:])
        split = find_best_splits(
            counts.reshape(len(classes), -1, NUM_BINS).swapaxes(0, 1),
            np.zeros(1, np.int64),
        )
        return pa.table(
            {
                "node": histograms["node"][:1],
                **split._asdict(),
                "mixed": [len(classes) > 1],
            }
        )

    schema = "node long, candidate long, border long, decrease double, below long, above long, mixed boolean"
    histograms_df = blocks_df.mapInArrow(
        compute_partial_histograms, "node long, counts binary"
    )
    node_sizes = {}
    num_tasks = compute_task_count(blocks_df.sparkSession, len(nodes), 16, 256)
    for split in sorted(
        histograms_df.repartition(num_tasks, "node")
        .groupBy("node")
        .applyInArrow(select_split, schema)
        .collect()
    ):
        node = nodes[split.node]
        if split.mixed and split.above:
            feature = int(forest.candidates(node)[split.candidate])
            decreases[node.tree, feature] += split.decrease
            for is_right, size in ((False, split.below), (True, split.above)):
                node_sizes[
                    _Node(node.tree, (*node.path, (feature, split.border, is_right)))
                ] = size
        elif split.mixed and node.ruled_out + forest.tried < forest.width:
            node_sizes[node._replace(ruled_out=node.ruled_out + forest.tried)] = (
                split.below
            )
    return node_sizes


def _grow_small_nodes(
    blocks_df: DataFrame,
    forest: _RandomForest,
    node_sizes: Mapping[_Node, int],
    decreases: np.ndarray,
) -> None:
    """Grow the full subtree of each node in ``node_sizes`` within one task, updating ``decreases`` in place."""
    nodes = sorted(node_sizes)

    def serialize_rows(batches: ArrowBatches) -> ArrowBatches:
        for node_index, bins, rows, groups, sample_weights in forest.members(
            batches, nodes
        ):
            packed = (
                groups.tobytes()
                + sample_weights.tobytes()
                + bins.take(rows, axis=1).tobytes()
            )
            content = pa.compress(packed, "zstd", asbytes=True)
            yield pa.record_batch(
                {"node": [node_index], "rows": [len(rows)], "content": [content]}
            )

    def deserialize_rows(chunk: dict) -> tuple[np.ndarray, ...]:
        content = pa.decompress(
            chunk["content"], chunk["rows"] * (5 + forest.width), "zstd"
        )
        groups = np.frombuffer(content, np.int32, chunk["rows"])
        weights_and_bins = np.frombuffer(
            content, np.uint8, offset=groups.nbytes
        ).reshape(-1, chunk["rows"])
        return weights_and_bins[1:].T, groups, weights_and_bins[0]

    def grow_subtree(chunks: pa.Table) -> pa.Table:
        node = nodes[chunks["node"][0].as_py()]
        bins, groups, sample_weights = map(
            np.concatenate, zip(*map(deserialize_rows, chunks.to_pylist()))
        )
        subtree_decreases = compute_subtree_impurity_decreases(
            bins, groups, sample_weights, forest.tried, forest.random(node)
        )
        return pa.table(
            {
                "tree": np.full(len(subtree_decreases), node.tree),
                "feature": np.arange(len(subtree_decreases)),
                "decrease": subtree_decreases,
            }
        )

    num_tasks = compute_task_count(
        blocks_df.sparkSession, sum(node_sizes.values()), 10_000, 4_000_000
    )
    chunks_df = blocks_df.mapInArrow(
        serialize_rows, "node long, rows long, content binary"
    )
    chunks_by_node = (
        chunks_df.withColumn("node", F.col("node").cast("int"))
        .repartitionById(num_tasks, "node")
        .groupBy("node")
    )
    decreases_df = chunks_by_node.applyInArrow(
        grow_subtree, "tree long, feature long, decrease double"
    )
    # Sum as decimals so the result does not depend on aggregation order.
    totals_df = decreases_df.groupBy("tree", "feature").agg(
        F.sum(F.col("decrease").cast("decimal(28,12)"))
    )
    for tree, feature, total in totals_df.collect():
        decreases[tree, feature] += float(total)
