import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.execution import create_local_df
from aislewise.llm import reports
from aislewise.llm.bk_tree import BkForest
from aislewise.llm.simhash import (
    build_block_masks,
    drop_near_duplicates,
    find_fingerprint_edges,
    find_near_duplicate_groups,
)
from aislewise.operators.components import connected_components
from tests.llm.brute_force import find_pairs_within_distance, components, fingerprint
from tests.llm.corpora import collect_row_counts


def expected_groups(rows):
    fingerprints = [fingerprint(text) for _, text in rows]
    component_by_fp = components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    for (doc_id, _), fp in zip(rows, fingerprints):
        ids = [
            other_id
            for (other_id, _), other_fp in zip(rows, fingerprints)
            if other_fp in component_by_fp[fp] and other_id is not None
        ]
        yield doc_id, fp, min(ids, default=None)


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 1023)),
    st.lists(st.integers(0, 1023)),
    st.integers(0, 7),
    st.integers(0, 4),
)
def test_bk_forest_finds_exactly_the_nodes_within_radius(values, queries, mask, radius):
    forest = BkForest.build(np.array(values, np.uint64), np.uint64(mask))
    query_indices, node_indices = forest.search(np.array(queries, np.uint64), radius)
    pairs = (
        (index, value, query ^ value)
        for index, query in enumerate(queries)
        for value in set(values)
    )
    expected = [
        (index, value)
        for index, value, diff in pairs
        if diff.bit_count() <= radius and not diff & mask
    ]
    assert sorted(zip(query_indices, forest.nodes[node_indices])) == sorted(expected)


@pytest.mark.parametrize(("fingerprints", "masks"), [(0, 5), (10**7, 15), (10**10, 35)])
def test_four_bit_flips_leave_at_least_one_mask_unaffected(fingerprints, masks):
    block_masks = build_block_masks(fingerprints, 4)
    assert len(block_masks) == masks
    for bits in combinations([1 << bit for bit in range(52, 64)], 4):
        assert any(not mask & sum(bits) for mask in block_masks)


def test_skewed_shards_preserve_connectivity_with_few_edges(spark, either_join):
    rng = random.Random(1)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 60, 4), 4)) for _ in range(500)
    }
    chain = {-1 << bits for bits in range(0, 48, 4)}
    fingerprints = sorted(
        dense_cluster | chain | {rng.getrandbits(64) - 2**63 for _ in range(300)}
    )
    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint long")
    edges = find_fingerprint_edges(fingerprints_df, 4, shard_size=128).collect()
    pairs = find_pairs_within_distance(fingerprints, 4)
    assert components(fingerprints, edges) == components(fingerprints, pairs)
    assert len(edges) < len(pairs) / 4


def test_edge_case_rows_are_grouped_and_deduplicated(odd_docs, odd_rows):
    expected = list(expected_groups(odd_rows))
    actual = find_near_duplicate_groups(odd_docs).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert collect_row_counts(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id, _, min_id in set(expected) if doc_id == min_id
    )


def test_grouping_does_not_use_single_task_solver(odd_docs, odd_rows, monkeypatch):
    monkeypatch.delattr("aislewise.operators.components._solve")
    actual = find_near_duplicate_groups(odd_docs).collect()
    expected = expected_groups(odd_rows)
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(expected)


def test_distributed_merging_finds_components_of_chain_and_star_graphs(spark):
    edges = [
        *((node, node + 1) for node in range(99)),
        *((100, node) for node in range(101, 200)),
        (200, 201),
    ]
    actual = connected_components(
        create_local_df(spark, edges, "left long, right long"), finish_in_task=False
    ).collect()
    groups = [
        sorted(node for node, label in actual if label == component)
        for component in {row.component for row in actual}
    ]
    assert sorted(groups) == [list(range(100)), list(range(100, 200)), [200, 201]]


def test_empty_table_has_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id in expected_groups(sample_rows)
    ]
    assert sorted(
        map(tuple, reports.near_duplicates(spark, small_dir).collect())
    ) == sorted(expected)
