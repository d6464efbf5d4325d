"""Brute-force, single-machine reference implementations of the algorithms."""

from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np


def distances(left, right):
    return np.array([np.linalg.norm(right - row, axis=1) for row in left])


def nearest_rows(matrix, k):
    """Return the indices and distances of each row's ``k`` nearest other rows, breaking ties by lowest index."""
    dists = distances(matrix, matrix)
    np.fill_diagonal(dists, np.inf)
    order = np.argsort(dists, axis=1, kind="stable")[:, : min(k, len(matrix) - 1)]
    return order, np.take_along_axis(dists, order, axis=1)


def donors_by_distance(matrix, row, column):
    """Return all candidate donor rows for imputing a missing value, nearest first, and their distances."""
    squared_diffs = (matrix - matrix[row]) ** 2
    shared_counts = (~np.isnan(squared_diffs)).sum(axis=1)
    donors = np.flatnonzero((shared_counts > 0) & ~np.isnan(matrix[:, column]))
    dists = np.sqrt(np.nansum(squared_diffs[donors], axis=1) / shared_counts[donors])
    order = np.argsort(dists, kind="stable")
    return donors[order], dists[order]


def dbscan(matrix, radius, min_points):
    is_neighbour = distances(matrix, matrix) <= radius
    is_core = is_neighbour.sum(axis=1) >= min_points
    clusters = np.full(len(matrix), -1)
    for start in np.flatnonzero(is_core):
        if clusters[start] < 0:
            cluster_id, frontier = clusters.max() + 1, [start]
            while len(frontier):
                clusters[frontier] = cluster_id
                frontier = np.flatnonzero(
                    is_neighbour[frontier].any(axis=0) & is_core & (clusters < 0)
                )
    for row in np.flatnonzero(~is_core):
        clusters[row] = min(clusters[is_neighbour[row] & is_core], default=-1)
    return (
        np.where(is_core, "core", np.where(clusters >= 0, "border", "noise")),
        clusters,
    )


def silhouettes(matrix, labels, dists=None):
    dists = distances(matrix, matrix) if dists is None else dists
    _, groups, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    sums = dists @ np.eye(len(sizes))[groups]
    row_indices = np.arange(len(matrix))
    intra_dist = sums[row_indices, groups] / np.maximum(sizes[groups] - 1, 1)
    mean_dists = sums / sizes
    mean_dists[row_indices, groups] = np.inf
    inter_dist = mean_dists.min(axis=1)
    return np.where(
        sizes[groups] > 1,
        (inter_dist - intra_dist)
        / np.maximum(np.maximum(intra_dist, inter_dist), 1e-300),
        0.0,
    )


def group_means(matrix, labels):
    return np.array(
        [matrix[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def within_cluster_sum_of_squares(matrix, labels):
    return (
        (
            matrix
            - group_means(matrix, labels)[np.unique(labels, return_inverse=True)[1]]
        )
        ** 2
    ).sum()


def best_inertia(matrix, k, runs):
    """Return the lowest inertia across several independent k-means++ runs."""
    rng, inertias = np.random.default_rng(1), []
    for _ in range(runs):
        centres = matrix[[rng.integers(len(matrix))]]
        while len(centres) < k:
            weights = distances(centres, matrix).min(axis=0) ** 2
            centres = np.vstack(
                [centres, matrix[rng.choice(len(matrix), p=weights / weights.sum())]]
            )
        previous = None
        labels = distances(centres, matrix).argmin(axis=0)
        while not np.array_equal(previous, labels):
            previous = labels
            labels = distances(group_means(matrix, labels), matrix).argmin(axis=0)
        inertias.append(within_cluster_sum_of_squares(matrix, labels))
    return min(inertias)


def ward_cuts(matrix, cluster_counts):
    """Return exact Ward labels of all rows for each of ``cluster_counts``, using the nearest-neighbour chain."""
    means = matrix.copy()
    sizes = np.ones(len(matrix))
    merges = []
    chain = []
    while len(merges) < len(matrix) - 1:
        active = np.flatnonzero(sizes)
        chain = chain or [active[0]]
        current = chain[-1]
        candidates = active[active != chain[-1]]
        weights = (
            sizes[candidates] * sizes[current] / (sizes[candidates] + sizes[current])
        )
        costs = weights * ((means[candidates] - means[current]) ** 2).sum(axis=1)
        if len(chain) > 1 and costs[candidates == chain[-2]][0] <= costs.min():
            source, target = chain.pop(), chain.pop()
            means[target] = np.average(
                means[[target, source]], axis=0, weights=sizes[[target, source]]
            )
            sizes[target], sizes[source] = sizes[target] + sizes[source], 0
            merges.append((costs.min(), target, source))
        else:
            chain.append(candidates[costs.argmin()])
    labels, cuts = np.arange(len(matrix)), {}
    for num_merges, (_, target, source) in enumerate(sorted(merges), start=1):
        labels[labels == labels[source]] = labels[target]
        if len(matrix) - num_merges in cluster_counts:
            cuts[len(matrix) - num_merges] = labels.copy()
    return cuts


def linkage_cut(means, sizes, linkage, num_clusters):
    """Return clusters as sets of leaf indices, computed directly from the linkage definition."""
    dists = distances(means, means)

    def linkage_distance(pair):
        left, right = map(list, pair)
        cross_dists = dists[np.ix_(left, right)]
        if linkage == "ward":
            a, b = sizes[left].sum(), sizes[right].sum()
            return (
                a
                * b
                / (a + b)
                * (
                    (sizes[left] @ means[left] / a - sizes[right] @ means[right] / b)
                    ** 2
                ).sum()
            )
        if linkage == "average":
            return np.average(cross_dists, weights=np.outer(sizes[left], sizes[right]))
        return cross_dists.max() if linkage == "complete" else cross_dists.min()

    clusters = {frozenset([leaf]) for leaf in range(len(means))}
    merge_costs = {pair: linkage_distance(pair) for pair in combinations(clusters, 2)}
    while len(clusters) > num_clusters:
        left, right = min(merge_costs, key=merge_costs.get)
        clusters -= {left, right}
        merge_costs = {
            pair: cost
            for pair, cost in merge_costs.items()
            if left not in pair and right not in pair
        }
        merge_costs |= {
            (other, left | right): linkage_distance((other, left | right))
            for other in clusters
        }
        clusters.add(left | right)
    return clusters


def labels_to_sets(labels):
    return {
        frozenset(np.flatnonzero(np.asarray(labels) == label).tolist())
        for label in set(labels)
    }


def mean_shift_modes(matrix, bandwidth):
    candidates = []
    for centre in np.unique(np.rint(matrix / bandwidth), axis=0) * bandwidth:
        for _ in range(300):
            neighbours = matrix[np.linalg.norm(matrix - centre, axis=1) <= bandwidth]
            if not len(neighbours):
                break
            previous, centre = centre, neighbours.mean(axis=0)
            if np.linalg.norm(centre - previous) <= 0.001 * bandwidth:
                break
        if len(neighbours):
            candidates.append((len(neighbours), tuple(centre)))
    modes = []
    for _, centre in sorted(candidates, reverse=True):
        if all(np.linalg.norm(np.subtract(centre, mode)) > bandwidth for mode in modes):
            modes.append(centre)
    return np.array(modes)


def compute_som_errors(matrix, weights, cols):
    """Return each row's best matching unit and quantization error, and the overall topographic error."""
    dists = distances(weights, matrix).T
    first, second = np.argsort(dists, axis=1, kind="stable")[:, :2].T
    grid_dists = np.maximum(
        abs(first // cols - second // cols), abs(first % cols - second % cols)
    )
    return first, dists.min(axis=1), (grid_dists > 1).mean()


def forest_importances(matrix, labels, num_trees, max_features):
    """Return the mean Gini importances of fully grown trees fitted on bootstrap samples."""
    rng = np.random.default_rng(0)
    totals = np.zeros(matrix.shape[1])
    class_ids = np.unique(labels, return_inverse=True)[1]
    one_hot = np.eye(class_ids.max() + 1)[class_ids]

    def find_best_split(rows, feature):
        rows = rows[np.argsort(matrix[rows, feature])]
        counts = one_hot[rows].cumsum(axis=0)
        left_sizes = np.arange(1, len(rows))
        left = counts[:-1]
        right = counts[-1] - counts[:-1]
        gains = (left**2).sum(axis=1) / left_sizes + (right**2).sum(
            axis=1
        ) / left_sizes[::-1]
        gains[np.diff(matrix[rows, feature]) == 0] = -np.inf
        return (
            gains.max() - (counts[-1] ** 2).sum() / len(rows),
            feature,
            np.split(rows, [gains.argmax() + 1]),
        )

    for _ in range(num_trees):
        impurity_decrease = np.zeros(len(totals))
        pending = [rng.integers(len(matrix), size=len(matrix))]
        while pending:
            rows = pending.pop()
            varying_features = np.flatnonzero(np.ptp(matrix[rows], axis=0))
            if np.ptp(class_ids[rows]) and len(varying_features):
                gain, feature, children = max(
                    find_best_split(rows, candidate)
                    for candidate in rng.permutation(varying_features)[:max_features]
                )
                impurity_decrease[feature] += gain
                pending += children
        totals += impurity_decrease / impurity_decrease.sum()
    return totals / num_trees


def frequent_itemsets(baskets, min_support):
    counts = Counter(
        itemset
        for items in baskets
        for size in range(1, len(set(items)) + 1)
        for itemset in combinations(sorted(set(items)), size)
    )
    return {
        itemset: count
        for itemset, count in counts.items()
        if count >= Fraction(str(min_support)) * len(baskets)
    }


def scale_by_each_method(matrix):
    q1, median, q3 = np.quantile(matrix, [0.25, 0.5, 0.75], axis=0)
    params = {
        "standard": (matrix.mean(axis=0), matrix.std(axis=0)),
        "minmax": (matrix.min(axis=0), np.ptp(matrix, axis=0)),
        "robust": (median, q3 - q1),
    }
    return {
        method: (matrix - centre) / np.where(scale, scale, 1.0)
        for method, (centre, scale) in params.items()
    }
