"""Test truncated dendrograms against brute-force pairwise distances."""

from itertools import combinations

import numpy as np
import pytest

from aislewise.operators.clustering import dendrogram
from aislewise.operators.components import union_sets
from aislewise.operators.vectors.points import PointSet
from aislewise.plans.clustering import linkage_dendrograms
from aislewise.sources.outputs import OutputFolder
from tests.support import brute_force
from tests.support.tables import matrix_to_df, read_matrix

LINKAGE_AGGREGATORS = {"single": np.min, "complete": np.max, "average": np.mean}


def is_within_linkage_limit(distances, linkage, limit):
    if linkage == "single":
        return not union_sets(
            np.arange(len(distances)), *np.nonzero(distances <= limit)
        ).any()
    return (
        len(distances) == 1
        or LINKAGE_AGGREGATORS[linkage](distances[np.triu_indices(len(distances), 1)])
        <= limit
    )


def test_merge_heights_match_min_linkage_distances_and_leaves_are_compact(
    spark, medium_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(dendrogram, "WITNESSES_PER_LEAF", 128)
    _, matrix = read_matrix(medium_dir)
    distances = brute_force.distances(matrix, matrix)
    tables = (
        linkage_dendrograms(spark, medium_dir, str(tmp_path))
        .toPandas()
        .groupby(["linkage", "kind"])
    )
    assert (
        OutputFolder(spark, str(tmp_path)).table("merge_table", "csv").read().count()
        == 3 * 49
    )

    for linkage, aggregate in LINKAGE_AGGREGATORS.items():
        nodes, customers = (
            tables.get_group((linkage, kind)).sort_values("node_id")
            for kind in ("node", "customer")
        )
        clusters = {
            leaf: np.flatnonzero(customers["parent_no"] == leaf) for leaf in range(50)
        }
        assert (
            nodes["node_id"].tolist() == list(range(99))
            and nodes["height"].iloc[50:].is_monotonic_increasing
        )
        limit = 1.25 * nodes["height"].iloc[50]
        assert all(
            is_within_linkage_limit(distances[np.ix_(rows, rows)], linkage, limit)
            for rows in clusters.values()
        )

        linkage_distances = {
            (a, b): aggregate(distances[np.ix_(clusters[a], clusters[b])])
            for a, b in combinations(clusters, 2)
        }
        for merge in nodes.iloc[50:].itertuples():
            children = tuple(nodes["node_id"][nodes["parent_no"] == merge.node_id])
            assert [merge.height] * 2 == pytest.approx(
                [linkage_distances[children], min(linkage_distances.values())], rel=0.05
            )
            rows = np.concatenate([clusters.pop(child) for child in children])
            linkage_distances = {
                pair: value
                for pair, value in linkage_distances.items()
                if not set(pair) & set(children)
            }
            linkage_distances |= {
                (other, merge.node_id): aggregate(
                    distances[np.ix_(clusters[other], rows)]
                )
                for other in clusters
            }
            clusters[merge.node_id] = rows
            assert merge.customers == len(rows)
        assert len(clusters[98]) == len(matrix)


def test_duplicates_are_split_across_leaves_when_too_few_distinct_rows(spark):
    df, columns = matrix_to_df(spark, np.array([[0.0], [0.0], [0.0], [2.0], [10.0]]))
    with PointSet.of(df, "id", columns) as points:
        tree = dendrogram.top_of_dendrogram(
            points, dendrogram.Cover.of(points, 0), "average", leaves=4, seed=0
        )
    assert sorted(tree.members.collect()) == [(0, 0), (1, 3), (2, 0), (3, 1), (4, 2)]
    assert [(node.size, node.height) for node in sorted(tree.nodes.collect())[4:]] == [
        (3, 0.0),
        (4, 2.0),
        (5, 9.5),
    ]
