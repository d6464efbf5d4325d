"""Association rules: every split of a frequent itemset into an antecedent and a consequent.

MLlib only generates rules with single-item consequents. Rules here also keep their basket counts, so thresholds and
rankings can be evaluated on integers and are unaffected by rounding.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import measure_size_in_bytes
from aislewise.functions.numeric import exact_product, fraction_sort_key
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import top_per_group

RULE_SIDES = ("antecedent", "consequent")


def generate_association_rules(
    itemsets: DataFrame,
    by: Sequence[str],
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
) -> DataFrame:
    """Generate each group's rules with their ``support``, ``confidence``, ``lift`` and underlying basket counts.

    ``itemsets`` is read several times, so it should be stored or materialized.
    """
    masks = F.sequence(F.lit(1), F.expr("shiftleft(1L, size(itemset)) - 2"))
    splits = itemsets.filter(F.size("itemset") > 1).withColumn(
        "_mask", F.explode(masks)
    )

    def filter_by_mask(bit: int) -> Column:
        return F.filter("itemset", lambda _, idx: F.getbit(F.col("_mask"), idx) == bit)

    rules = splits.select(
        *by,
        filter_by_mask(1).alias("antecedent"),
        filter_by_mask(0).alias("consequent"),
        "baskets",
        "total_baskets",
    )
    size_bytes = measure_size_in_bytes(itemsets)
    for side in RULE_SIDES:
        counts = itemsets.select(
            *by, F.col("itemset").alias(side), F.col("baskets").alias(f"{side}_baskets")
        )
        rules = join_lookup(
            rules, counts, [*by, side], null_safe=True, lookup_bytes=size_bytes
        )
    return score_and_filter_rules(rules, by, min_confidence, min_lift)


def score_and_filter_rules(
    rules: DataFrame, by: Sequence[str], min_confidence: float, min_lift: float
) -> DataFrame:
    """Keep the rules that meet both thresholds and compute support, confidence and lift from their basket counts."""
    joint, total, antecedent, consequent = _get_count_columns()
    observed = exact_product(joint, total)
    expected = exact_product(antecedent, consequent)
    numerator, denominator = Fraction(str(min_lift)).as_integer_ratio()
    filtered = rules.filter(
        (joint / antecedent >= min_confidence)
        & (observed * denominator >= expected * numerator)
    )
    return filtered.select(
        *by,
        *RULE_SIDES,
        (joint / total).alias("support"),
        (joint / antecedent).alias("confidence"),
        (observed.cast("double") / expected.cast("double")).alias("lift"),
        *_get_count_columns(),
    )


def with_interest_measures(rules: DataFrame) -> DataFrame:
    """Add each side's support, ``leverage``, ``conviction`` (infinite at confidence 1) and Zhang's metric."""
    joint, total, antecedent, consequent = _get_count_columns()
    s = joint / total
    a = antecedent / total
    c = consequent / total
    leverage = s - a * c
    return rules.withColumns(
        {
            "antecedent_support": a,
            "consequent_support": c,
            "leverage": leverage,
            "conviction": F.when(joint == antecedent, math.inf).otherwise(
                (1 - c) / (1 - F.col("confidence"))
            ),
            "zhang": F.coalesce(
                F.try_divide(leverage, F.greatest(s * (1 - a), a * (c - s))), F.lit(0.0)
            ),
        }
    )


def lift_sort_key() -> Column:
    """Return a sort key that orders the rules within a group by exact lift."""
    joint, _, antecedent, consequent = _get_count_columns()
    return fraction_sort_key(joint, exact_product(antecedent, consequent))


def get_top_rules(rules: DataFrame, by: Sequence[str], count: int) -> DataFrame:
    """Return the top ``count`` rules per group, ranked by descending lift, then antecedent, then consequent."""
    with_sort_key = rules.withColumn("_lift", lift_sort_key())
    top_rules = top_per_group(
        with_sort_key, by, [F.desc("_lift"), *RULE_SIDES], count, "rule_rank"
    )
    return top_rules.select(
        *by, "rule_rank", *RULE_SIDES, "support", "confidence", "lift"
    )


def compare_rules(train: DataFrame, test: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the train, test and shared rule counts and the mean relative lift difference per group with rules."""
    join_keys = [*by, *RULE_SIDES]
    train_lift = F.col("_train_lift")
    test_lift = F.col("_test_lift")
    lifts = train.select(*join_keys, F.col("lift").alias("_train_lift")).join(
        test.select(*join_keys, F.col("lift").alias("_test_lift")), join_keys, "full"
    )
    relative_diff = F.abs(train_lift - test_lift) / train_lift
    return lifts.groupBy(*by).agg(
        F.count(train_lift).alias("train_rules"),
        F.count(test_lift).alias("test_rules"),
        F.count(relative_diff).alias("shared_rules"),
        F.avg(relative_diff).alias("mean_lift_difference"),
    )


def _get_count_columns() -> list[Column]:
    return [
        F.col(name)
        for name in (
            "baskets",
            "total_baskets",
            "antecedent_baskets",
            "consequent_baskets",
        )
    ]
