"""Tests that joins and row numbering stay correct and balanced when a hot key holds a third of the rows."""

import pytest
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.duplicates import DuplicateKeySplit, find_duplicate_records
from aislewise.operators.joins import join_lookup, join_on
from aislewise.operators.ranking import top_rows, with_group_row_number, with_position
from tests.support.compare import assert_same_rows

NUM_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 100 != 1, F.col("id") % 5000
    )
    return spark.range(NUM_ROWS, numPartitions=32).select(key.alias("key"))


def max_partition_share(df):
    return (
        max(
            row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
        )
        / NUM_ROWS
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_join, skewed, how, null_safe):
    lookup_df = create_local_df(
        spark,
        [(7, "a"), (7, "b"), (8, "c"), (None, "d"), (-1, "e")],
        "key long, name string",
    )
    actual_df, expected_df = (
        join(skewed, lookup_df, ["key"], how, null_safe)
        for join in (join_lookup, join_on)
    )
    assert_same_rows(
        *(df.groupBy(*df.columns).count().toArrow() for df in (actual_df, expected_df))
    )


def test_lookup_join_spreads_identical_hot_key_rows_across_partitions(
    spark, either_join, fixed_partitions, skewed
):
    lookup_df = spark.range(5000).select(
        F.col("id").alias("key"), F.lit("x").alias("name")
    )
    assert max_partition_share(join_lookup(skewed, lookup_df, ["key"])) < 0.25


def test_with_position_spreads_ties_across_partitions(fixed_partitions, skewed):
    numbered_df = with_position(skewed, [F.desc("key")])
    result = numbered_df.toPandas().sort_values("position")
    assert result["position"].tolist() == list(range(1, NUM_ROWS + 1))
    assert result["key"].fillna(-1).is_monotonic_decreasing
    assert max_partition_share(numbered_df) < 0.15


def test_row_numbers_restart_in_each_group(spark, either_join):
    rows = [
        (group, value)
        for group, size in (("a", 500), (None, 3), ("b", 1))
        for value in range(size)
    ]
    numbered_df = with_group_row_number(
        create_local_df(spark, rows, "name string, value int"),
        ["name"],
        [F.desc("value")],
    )
    assert numbered_df.count() == len(rows)
    assert all(
        row.position == row.group_size - row.value for row in numbered_df.collect()
    )


def test_top_rows_preserves_ranks_after_downstream_filter(spark):
    top_df = top_rows(spark.range(1000, numPartitions=7), [F.desc("id")], 4, "rank")
    assert top_df.where("id % 2 = 0").collect() == [(998, 2), (996, 4)]


def test_null_keys_count_as_duplicates(spark, either_join):
    rows = [
        (1, None, "x"),
        (2, None, "y"),
        (3, None, "x"),
        (4, "a", "x"),
        (5, "A", "x"),
    ]
    people_df = create_local_df(spark, rows, "id long, name string, town string")
    assert sorted(
        row.id for row in DuplicateKeySplit(people_df, ["name"]).others().collect()
    ) == [4, 5]
    assert sorted(find_duplicate_records(people_df, "id", ["name"]).collect()) == [
        (1, 1, 3, 1, False),
        (2, 1, 3, 2, False),
        (3, 1, 3, 3, True),
    ]
