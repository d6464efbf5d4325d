"""Test itemset mining and association rules against brute-force and hand-computed results."""

import math
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.baskets import itemsets as mining
from aislewise.operators.baskets.holdout import split_by_time
from aislewise.operators.baskets.itemsets import mine_frequent_itemsets
from aislewise.operators.baskets.rules import (
    generate_association_rules,
    get_top_rules,
    with_interest_measures,
)
from tests.support import brute_force


def make_baskets_df(spark, *item_lists):
    return create_local_df(
        spark, [(list(items),) for items in item_lists], "items array<string>"
    )


@pytest.fixture
def small_chunks(monkeypatch):
    monkeypatch.setattr(mining, "BASKETS_PER_CHUNK", 100)
    monkeypatch.setattr(mining, "CANDIDATES_PER_LIST", 150)


def test_itemsets_use_per_group_min_support(spark, either_join, small_chunks):
    rng = np.random.default_rng(0)
    min_supports = {"large": 0.03, None: 0.07, "single": 0.5}
    weights = 1 / np.arange(1, 41)

    def sample_baskets(count):
        return [
            rng.choice(40, rng.integers(11), p=weights / weights.sum())
            .astype(str)
            .tolist()
            for _ in range(count)
        ]

    groups = {
        "large": sample_baskets(1500),
        None: sample_baskets(100),
        "single": [list("abcdefg")],
    }
    rows = [
        (name, min_supports[name], items)
        for name, item_lists in groups.items()
        for items in item_lists
    ]
    baskets_df = create_local_df(
        spark, rows, "name string, floor double, items array<string>"
    ).repartition(5)
    itemsets = mine_frequent_itemsets(
        baskets_df, ["name", "floor"], F.col("floor")
    ).collect()
    for name, item_lists in groups.items():
        actual = [
            (tuple(row.itemset), row.baskets) for row in itemsets if row.name == name
        ]
        assert sorted(actual) == sorted(
            brute_force.frequent_itemsets(item_lists, min_supports[name]).items()
        )


def test_min_support_is_inclusive(spark):
    baskets_df = make_baskets_df(spark, *["ab"] * 7, *["c"] * 6, *[""] * 87)
    assert sorted(
        row.itemset for row in mine_frequent_itemsets(baskets_df, [], 0.07).collect()
    ) == [["a"], ["a", "b"], ["b"]]


def test_prunes_candidates_with_infrequent_subsets(spark, monkeypatch):
    original_count = mining._count
    counted_itemsets = []

    def count_spy(chunks, candidates, by):
        counted_itemsets.extend("".join(row.itemset) for row in candidates.collect())
        return original_count(chunks, candidates, by)

    monkeypatch.setattr(mining, "_count", count_spy)
    assert (
        mine_frequent_itemsets(make_baskets_df(spark, "abc", "ad"), [], 0.5).count()
        == 9
    )
    assert sorted(counted_itemsets) == ["ab", "abc", "ac", "ad", "bc", "bd", "cd"]


def test_large_basket_does_not_cause_combinatorial_explosion(spark):
    names = [f"item {i}" for i in range(400)]
    baskets_df = make_baskets_df(spark, names, *[[name] for name in names])
    assert mine_frequent_itemsets(baskets_df, [], 0.004).count() == 400


def test_full_chunks_count_every_basket_once(spark):
    id_col = F.col("id")
    items = F.array(
        *[F.when(id_col % step == 0, name) for name, step in zip("abca", (1, 2, 3, 5))]
    )
    baskets_df = spark.range(300_000, numPartitions=2).select(
        F.when(id_col % 7 > 0, items).alias("items")
    )
    actual = {
        "".join(row.itemset): row[1:3]
        for row in mine_frequent_itemsets(baskets_df, [], 0.1).collect()
    }
    steps = {"a": 1, "b": 2, "c": 3, "ab": 2, "ac": 3, "bc": 6, "abc": 6}
    assert actual == {
        name: (np.count_nonzero(np.arange(0, 300_000, step) % 7), 300_000)
        for name, step in steps.items()
    }


def test_taxonomy_deduplicates_categories_and_counts_uncategorized_baskets(
    spark, either_join
):
    rows = [("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("c", None)]
    taxonomy_df = create_local_df(spark, rows, "item string, category string")
    itemsets_df = mine_frequent_itemsets(
        make_baskets_df(spark, "ab", "b", "cd", ""), [], 0.25, taxonomy=taxonomy_df
    )
    assert sorted(itemsets_df.select("itemset", "support").collect()) == [
        (["x"], 0.5),
        (["x", "y"], 0.25),
        (["y"], 0.25),
    ]


def test_itemsets_respect_max_size(spark):
    assert (
        mine_frequent_itemsets(
            make_baskets_df(spark, "abcde"), [], 0.5, max_size=3
        ).count()
        == 5 + 10 + 10
    )


def test_time_split_is_exact_for_intraday_and_duplicate_timestamps(spark, either_join):
    start = datetime(2024, 1, 1, tzinfo=timezone.utc)
    hours = {
        1: list(range(0, 700, 7)),
        2: [5] * 11,
        3: [5],
        4: [0, 1, 2, 3, 24],
        5: [9],
    }
    rows = [
        (customer, start + timedelta(hours=hour), hour)
        for customer in hours
        for hour in hours[customer]
    ]
    baskets_df = create_local_df(
        spark, rows, "customer long, moment timestamp, hour int"
    )
    labels_df = create_local_df(
        spark,
        [(customer, -customer) for customer in (1, 2, 3, 4)],
        "customer long, label long",
    )
    split = split_by_time(baskets_df, labels_df, ["moment"], Fraction(4, 5))
    assert sorted(split.sizes.collect()) == [
        (-4, 4, 1),
        (-3, 0, 1),
        (-2, 8, 3),
        (-1, 80, 20),
    ]
    assert sorted(
        split.baskets.select("customer", "hour", "is_early").collect()
    ) == sorted(
        (customer, hour, index < len(hours[customer]) * 4 // 5)
        for customer in (1, 2, 3, 4)
        for index, hour in enumerate(hours[customer])
    )


def test_rules_have_all_splits_and_measures(spark, either_join):
    itemsets_df = mine_frequent_itemsets(
        make_baskets_df(spark, "abc", "cba", "aab", "c"), [], 0.5
    )
    rules_df = with_interest_measures(generate_association_rules(itemsets_df, []))
    rules_by_split = {
        ("".join(row.antecedent), "".join(row.consequent)): row
        for row in rules_df.collect()
    }
    assert len(rules_by_split) == 3 * 2 + 6

    def get_measures(rule):
        return (
            rule.support,
            rule.confidence,
            rule.lift,
            rule.leverage,
            rule.conviction,
            rule.zhang,
        )

    assert get_measures(rules_by_split["a", "b"]) == pytest.approx(
        (3 / 4, 1, 4 / 3, 3 / 16, math.inf, 1)
    )
    assert get_measures(rules_by_split["c", "ab"]) == pytest.approx(
        (1 / 2, 2 / 3, 8 / 9, -1 / 16, 3 / 4, -1 / 3)
    )
    top_rules_df = get_top_rules(
        generate_association_rules(itemsets_df, [], min_lift=1.0).withColumn(
            "shop", F.lit(1)
        ),
        ["shop"],
        3,
    )
    assert [
        (row.antecedent, row.consequent) for row in sorted(top_rules_df.collect())
    ] == [
        (["a"], ["b"]),
        (["a"], ["b", "c"]),
        (["a", "c"], ["b"]),
    ]
