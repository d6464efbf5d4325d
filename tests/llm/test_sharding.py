from collections import Counter

import pytest

from aislewise.llm import reports
from aislewise.llm.inputs import SHARD_TREE
from aislewise.llm.sharding import Shard, ShardTree, assign_shards, write_shards
from tests.llm.brute_force import utf8
from tests.llm.corpora import collect_row_counts

NUM_KEYS = 60_000


def compute_shard_assignments(spark, *trees):
    columns = [
        tree.shard_of("id").alias(str(index)) for index, tree in enumerate(trees)
    ]
    return spark.range(NUM_KEYS).select(*columns).toArrow().to_pandas().to_numpy().T


def test_shard_sizes_follow_weights_and_only_reweighted_subtrees_gain_rows(spark):
    reweighted = ShardTree(
        tuple(
            shard._replace(weight=4.0) if shard.number == 5 else shard
            for shard in SHARD_TREE.shards
        )
    )
    before, after, reordered = compute_shard_assignments(
        spark, SHARD_TREE, reweighted, ShardTree(SHARD_TREE.shards[::-1])
    )
    expected_counts = {
        shard.number: NUM_KEYS * shard.weight / 27 for shard in reweighted.shards
    }
    assert Counter(after) == pytest.approx(expected_counts, rel=0.1)
    assert (before == reordered).all()
    for old, new in set(zip(before[before != after], after[before != after])):
        assert (
            new == 5
            if old // 4 == new // 4
            else new // 4 == 1 if old // 12 == new // 12 else new // 12 == 0
        )


def test_adding_shard_moves_proportional_share_of_keys_only_to_new_shard(spark):
    before, one_added, two_added = compute_shard_assignments(
        spark, SHARD_TREE, SHARD_TREE.grown(), SHARD_TREE.grown().grown()
    )
    assert set(one_added[one_added != before]) == {24} and set(
        two_added[two_added != one_added]
    ) == {25}
    assert (one_added == 24).mean() == pytest.approx(1 / 25, rel=0.1)


def test_zero_weight_shard_gets_no_rows_and_zero_weight_tree_is_rejected(spark):
    assert set(
        compute_shard_assignments(
            spark, ShardTree((Shard("a", "x", 7, 0.0), Shard("b", "x", 9)))
        )[0]
    ) == {9}
    with pytest.raises(ValueError, match="weights"):
        ShardTree((Shard("a", "x", 7, 0.0),))


def test_edge_case_rows_get_contiguous_slots_and_are_written_to_assigned_shards(
    spark, odd_docs, odd_rows, no_docs, tmp_path
):
    assigned_df = assign_shards(odd_docs, SHARD_TREE)
    rows = assigned_df.collect()
    sizes = Counter(row.shard for row in rows)
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(odd_rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in sizes for slot in range(sizes[shard])
    }
    assert {(row.lot, row.position, row.row) for row in rows} == {("mine",) * 3}
    write_shards(odd_docs, SHARD_TREE, f"{tmp_path}/shards")
    assert collect_row_counts(
        spark.read.parquet(f"{tmp_path}/shards"), "doc_id", "shard"
    ) == collect_row_counts(assigned_df, "doc_id", "shard")
    assert assign_shards(no_docs, SHARD_TREE).isEmpty()


def test_report_includes_sizes_and_assignments_after_adding_shard(
    spark, small_dir, sample_rows
):
    rows = reports.shard_assignment(spark, small_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(utf8(text)) + 8 for doc_id, text in sample_rows
    }
    assert all(
        0 <= row.shard < 24 and row.grown_shard in (row.shard, 24) for row in rows
    )
