"""Test top association rules for small groups against brute force and on baskets too large to enumerate."""

from fractions import Fraction
from itertools import combinations, islice, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.execution import create_local_df
from aislewise.operators.baskets.all_rules import mine_all_rules
from aislewise.operators.baskets.rule_classes import BasketBitmapIndex, BasketSubset
from aislewise.operators.baskets.stability import evaluate_rule_stability
from aislewise.plans.baskets import mine_lift_rules


def make_local_baskets(baskets):
    items = set().union(*baskets)
    bitmaps = {
        item: sum((item in basket) << index for index, basket in enumerate(baskets))
        for item in items
    }
    return BasketBitmapIndex(bitmaps, len(baskets))


def brute_force_rules(baskets, min_support, min_confidence):
    items, rules = sorted(set().union(*baskets)), []
    for sides in product(range(3), repeat=len(items)):
        lhs, rhs = (
            tuple(item for item, side in zip(items, sides) if side == target_side)
            for target_side in (1, 2)
        )
        joint_count, lhs_count, rhs_count = (
            sum(set(itemset) <= basket for basket in baskets)
            for itemset in (lhs + rhs, lhs, rhs)
        )
        if (
            lhs
            and rhs
            and joint_count / len(baskets) >= min_support
            and joint_count / lhs_count >= min_confidence
        ):
            rules.append(
                (
                    -Fraction(joint_count, lhs_count * rhs_count),
                    lhs,
                    rhs,
                    joint_count,
                    len(baskets),
                    lhs_count,
                    rhs_count,
                )
            )
    return [rule[1:] for rule in sorted(rules)]


@settings(deadline=None)
@given(
    st.lists(st.sets(st.sampled_from("abcde")), min_size=1, max_size=7),
    st.floats(0.05, 0.5),
    st.floats(0, 1),
)
def test_rules_and_ordering_match_brute_force(baskets, min_support, min_confidence):
    assert list(
        make_local_baskets(baskets).rules(min_support, min_confidence)
    ) == brute_force_rules(baskets, min_support, min_confidence)


@settings(deadline=None)
@given(
    *[st.lists(st.sets(st.sampled_from("abcde")), min_size=1, max_size=5)] * 2,
    st.floats(0, 1),
)
def test_per_split_and_shared_rule_counts_match_brute_force(
    train, test, min_confidence
):
    splits = [
        BasketSubset(2 ** len(train) - 1, 0.2),
        BasketSubset((2 ** len(test) - 1) << len(train), 0.4),
    ]
    train_rules, test_rules = (
        {rule[:2] for rule in brute_force_rules(*split, min_confidence)}
        for split in ((train, 0.2), (test, 0.4))
    )
    for selected, expected in (
        (splits[:1], train_rules),
        (splits[1:], test_rules),
        (splits[::-1], train_rules & test_rules),
    ):
        assert sum(
            count
            for *_, count in make_local_baskets(train + test).rule_counts(
                selected, min_confidence
            )
        ) == len(expected)


def test_rules_for_twelve_item_basket_match_brute_force():
    baskets = [set("abcdefghijkl"), set("abcd"), set("cdef"), set("l")]
    expected = brute_force_rules(baskets, 0.2, 0.4)
    assert (
        list(islice(make_local_baskets(baskets).rules(0.2, 0.4), 100)) == expected[:100]
    )
    assert sum(
        count
        for *_, count in make_local_baskets(baskets).rule_counts(
            [BasketSubset(0b1111, 0.2)], 0.4
        )
    ) == len(expected)


def test_enumerated_rules_and_rule_classes_both_cover_all_rules(spark):
    itemsets = ["abcdefg", "abcd", "cdeh", "g", "", "abcd", "ah"]
    baskets = create_local_df(
        spark,
        [(None, list(items)) for items in itemsets],
        "name string, items array<string>",
    )
    expected = sorted(brute_force_rules(list(map(set, itemsets)), 0.05, 0.5))
    count_columns = [
        "baskets",
        "total_baskets",
        "antecedent_baskets",
        "consequent_baskets",
    ]

    enumerated = mine_all_rules(baskets, ["name"], 0.05, 0.5, most_listed=len(expected))
    rows = enumerated.rules.select("antecedent", "consequent", *count_columns).collect()
    assert (
        sorted((tuple(lhs), tuple(rhs), *counts) for lhs, rhs, *counts in rows)
        == expected
    )
    assert len(expected) > 1_000 and enumerated.classes.isEmpty()

    condensed = mine_all_rules(
        baskets, ["name"], 0.05, 0.5, most_listed=len(expected) - 1
    )
    baskets_by_item = {
        row.item: set(row.holders) for row in condensed.item_holders.collect()
    }

    def find_equivalent_subsets(items):
        subsets = (
            subset
            for size in range(len(items))
            for subset in combinations(items, size + 1)
        )
        supporting_baskets = set.intersection(*map(baskets_by_item.get, items))
        return [
            subset
            for subset in subsets
            if set.intersection(*map(baskets_by_item.get, subset)) == supporting_baskets
        ]

    expanded_rules = []
    for row in condensed.classes.collect():
        pairs = product(
            find_equivalent_subsets(row.antecedent_items),
            find_equivalent_subsets(row.consequent_items),
        )
        rules = [
            (lhs, rhs, *(row[name] for name in count_columns))
            for lhs, rhs in pairs
            if not set(lhs) & set(rhs)
        ]
        assert len(rules) == int(row.rule_count) > 0
        expanded_rules += rules
    assert sorted(expanded_rules) == expected
    assert (
        condensed.summary.drop("all_listed").collect()
        == enumerated.summary.drop("all_listed").collect()
    )


def test_rule_stability_handles_too_many_rules_to_enumerate(spark):
    def count_possible_rules(item_count):
        return 3**item_count - 2 * 2**item_count + 1

    items = [f"item {number:03}" for number in range(400)]
    rows = [
        ("long", "train", items[:30]),
        ("long", "train", []),
        ("long", "test", items[10:35]),
    ]
    baskets = create_local_df(
        spark,
        [*rows, ("endless", "test", items)],
        "name string, part string, items array<string>",
    )
    result = evaluate_rule_stability(
        baskets, "name", {"train": 0.02, "test": 0.05}, 0.2, count=10
    )
    assert sorted(result.comparison.collect()) == [
        ("endless", 0, None, 0, None),
        (
            "long",
            count_possible_rules(30),
            count_possible_rules(25),
            count_possible_rules(20),
            pytest.approx(0.5),
        ),
    ]
    assert result.top_rules.count() == 30 and result.training_rules.isEmpty()


def test_search_does_not_stall_when_antecedent_and_consequent_require_same_last_item():
    common_items = {f"item {number:03}" for number in range(300)}
    top_rules = list(
        islice(
            make_local_baskets([common_items | {"z"}, common_items]).rules(0.2, 0.0), 2
        )
    )
    assert [rule[:2] for rule in top_rules] == [
        (("item 000",), ("item 001",)),
        (("item 000",), ("item 001", "item 002")),
    ]


def test_lift_rules_handle_single_large_basket_segment_alongside_typical_segment(spark):
    items = [f"item {number:03}" for number in range(400)]
    rows = [
        ("alone", items),
        *[("many", ["tea", "milk"])] * 20,
        *[("many", ["rice"])] * 20,
    ]
    rules = sorted(
        mine_lift_rules(
            create_local_df(spark, rows, "segment string, items array<string>"),
            "segment",
        ).collect()
    )
    assert [tuple(rule) for rule in rules] == [
        *(
            ("alone", rank, items[:1], items[1 : rank + 1], 1.0, 1.0, 1.0)
            for rank in range(1, 31)
        ),
        ("many", 1, ["milk"], ["tea"], 0.5, 1.0, 2.0),
        ("many", 2, ["tea"], ["milk"], 0.5, 1.0, 2.0),
    ]
