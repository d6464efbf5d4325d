"""Split decision tree nodes by Gini impurity, using per-class histograms of binned features."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

NUM_BINS = 32

# A slot indexes one (node, class) pair. Tree levels with more slots than this are processed in batches.
MOST_SLOTS = 8_192


class Splits(NamedTuple):
    """The best split of each node: its ``candidate`` feature and ``border``, the last bin of the left child.

    ``above`` is 0 if every candidate feature is constant within the node.
    """

    candidate: np.ndarray
    border: np.ndarray
    decrease: np.ndarray
    below: np.ndarray
    above: np.ndarray


def compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Compute equal-frequency bin edges from a feature's ``sample``, or one bin per value at low cardinality."""
    values, counts = np.unique(sample, return_counts=True)
    edge_indices = np.arange(len(values) - 1)
    if len(values) > NUM_BINS:
        quantile_indices = np.searchsorted(
            np.cumsum(counts), np.arange(1, NUM_BINS) * len(sample) / NUM_BINS
        )
        extra_indices = np.linspace(
            0, edge_indices[-1], NUM_BINS - 1 - len(set(quantile_indices))
        ).astype(np.int64)
        edge_indices = np.union1d(
            np.minimum(quantile_indices, edge_indices[-1]), extra_indices
        )
    return values[edge_indices] / 2 + values[edge_indices + 1] / 2


def compute_histograms(
    candidate_bins: Iterable[np.ndarray], slots: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute weighted row counts by candidate feature, slot and bin."""
    offsets = slots * NUM_BINS
    total_bins = (slots.max() + 1) * NUM_BINS
    weights = sample_weights.astype(float)
    return np.array(
        [
            np.bincount(offsets + bins, weights, total_bins).reshape(-1, NUM_BINS)
            for bins in candidate_bins
        ]
    )


def find_best_splits(counts: np.ndarray, node_offsets: np.ndarray) -> Splits:
    """Find each node's best split, given the output of :func:`compute_histograms` and each node's first slot."""
    left = counts.cumsum(axis=2)
    right = left[:, :, -1:] - left
    left_sizes, left_squares, right_squares = (
        np.add.reduceat(values, node_offsets, axis=1)
        for values in (left, left**2, right**2)
    )
    right_sizes = left_sizes[:, :, -1:] - left_sizes
    purity = left_squares / np.maximum(left_sizes, 1) + right_squares / np.maximum(
        right_sizes, 1
    )
    best = (
        np.where(left_sizes * right_sizes > 0, purity, 0.0)
        .swapaxes(0, 1)
        .reshape(len(node_offsets), -1)
        .argmax(axis=1)
    )
    (candidate, threshold), node = np.divmod(best, NUM_BINS), np.arange(
        len(node_offsets)
    )
    threshold[left_sizes[candidate, node, threshold] == 0] = NUM_BINS - 1
    split_index = candidate, node, threshold
    decrease = np.maximum(purity[split_index] - purity[0, :, -1], 0.0)
    return Splits(
        candidate,
        threshold,
        decrease,
        left_sizes[split_index].astype(np.int64),
        right_sizes[split_index].astype(np.int64),
    )


def compute_subtree_impurity_decreases(
    bins: np.ndarray,
    groups: np.ndarray,
    sample_weights: np.ndarray,
    max_features: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Return each feature's impurity decrease from splitting until every leaf is pure or has identical binned rows.

    If all ``max_features`` candidates are constant within a node, the next features in its random order are tried.
    """
    num_features = bins.shape[1]
    flat_bins = bins.ravel()
    decreases, (classes, slots) = np.zeros(num_features), np.unique(
        groups, return_inverse=True
    )
    root = (
        np.zeros(len(classes), np.int64),
        rng.permutation(num_features)[None],
        np.zeros(1, np.int64),
    )
    pending = [
        (
            np.arange(len(groups)) * num_features,
            sample_weights,
            slots,
            *root,
            np.array([len(classes) > 1]),
        )
    ]
    while pending:
        (
            row_offsets,
            sample_weights,
            slots,
            slot_to_node,
            feature_orders,
            num_skipped,
            is_active,
        ) = level = pending.pop()
        nodes = np.flatnonzero(is_active)
        is_active_slot = is_active[slot_to_node]
        if len(nodes) > 1 and is_active_slot.sum() > MOST_SLOTS:
            in_first_half = np.arange(len(is_active)) < nodes[len(nodes) // 2]
            pending += [
                (*level[:-1], is_active & in_first_half),
                (*level[:-1], is_active & ~in_first_half),
            ]
            continue
        if not len(nodes):
            continue
        if not is_active_slot.all():
            active_rows = np.flatnonzero(is_active_slot.take(slots))
            row_offsets, sample_weights, slots = (
                row_offsets.take(active_rows),
                sample_weights.take(active_rows),
                (np.cumsum(is_active_slot) - 1).take(slots.take(active_rows)),
            )
        _, node_offsets, slot_to_node = np.unique(
            slot_to_node[is_active_slot], return_index=True, return_inverse=True
        )
        feature_orders, num_skipped = feature_orders[nodes], num_skipped[nodes]

        candidate_bins = (
            flat_bins.take(row_offsets + feature[slot_to_node].take(slots))
            for feature in feature_orders.T[:max_features]
        )
        splits = find_best_splits(
            compute_histograms(candidate_bins, slots, sample_weights), node_offsets
        )
        split_features = feature_orders[np.arange(len(nodes)), splits.candidate]
        decreases += np.bincount(split_features, splits.decrease, num_features)

        is_right = flat_bins.take(
            row_offsets + split_features[slot_to_node].take(slots)
        ) > splits.border.astype(np.uint8)[slot_to_node].take(slots)
        slots = slots + is_right * len(slot_to_node)
        is_occupied = np.bincount(slots, minlength=2 * len(slot_to_node)) > 0
        slots, slot_to_node = (np.cumsum(is_occupied) - 1).take(slots), np.append(
            slot_to_node, slot_to_node + len(nodes)
        )[is_occupied]
        unsplit_nodes = np.flatnonzero(splits.above == 0)
        child_feature_orders = rng.random((2 * len(nodes), num_features)).argsort(
            axis=1
        )
        child_num_skipped = np.zeros(2 * len(nodes), np.int64)
        child_feature_orders[unsplit_nodes], child_num_skipped[unsplit_nodes] = (
            np.roll(feature_orders[unsplit_nodes], -max_features, axis=1),
            num_skipped[unsplit_nodes] + max_features,
        )
        is_active = (np.bincount(slot_to_node, minlength=2 * len(nodes)) > 1) & (
            child_num_skipped < num_features
        )
        pending.append(
            (
                row_offsets,
                sample_weights,
                slots,
                slot_to_node,
                child_feature_orders,
                child_num_skipped,
                is_active,
            )
        )
    return decreases
