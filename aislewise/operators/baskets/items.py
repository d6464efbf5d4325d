"""Item-level statistics and item recommendations for customers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import materialize, measure_size_in_bytes, collect_aggregates
from aislewise.functions.numeric import fraction_sort_key
from aislewise.operators.baskets.rules import lift_sort_key
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import top_per_group

_OFFER_COLUMNS = ("offered_item", "trigger_item", "confidence", "lift")


def build_item_vocabulary(baskets: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the ``baskets`` containing each ``item`` and its ``mentions``, which include duplicates in a basket."""
    # Few baskets contain duplicates, so only those are exploded twice: once deduplicated and once as is.
    with_distinct = baskets.select(
        *by, "items", F.array_distinct("items").alias("_different")
    )
    has_duplicates = F.size("items") > F.size("_different")
    items = F.when(has_duplicates, F.concat("_different", "items")).otherwise(
        F.col("items")
    )
    mentions = with_distinct.select(
        *by,
        has_duplicates.alias("_repeats"),
        F.size("_different").alias("_length"),
        F.posexplode(items).alias("_at", "item"),
    )
    is_first_occurrence = F.col("_at") < F.col("_length")
    return mentions.groupBy(*by, "item").agg(
        F.count_if(is_first_occurrence).alias("baskets"),
        F.count_if(is_first_occurrence != F.col("_repeats")).alias("mentions"),
    )


def item_counts(baskets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the ``baskets`` containing each ``item`` per group. The row with a null item holds the group total.

    These counts are additive across batches of baskets.
    """
    item = F.explode_outer(F.array_union("items", F.array(F.lit(None)))).alias("item")
    return (
        baskets.select(*by, item)
        .groupBy(*by, "item")
        .agg(F.count("*").alias("baskets"))
    )


def compute_item_support(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Turn stored or materialized :func:`item_counts` into ``baskets``, ``total_baskets`` and ``support`` per item."""
    totals = counts.filter(F.col("item").isNull()).select(
        *by, F.col("baskets").alias("total_baskets")
    )
    items = join_lookup(counts.dropna(subset="item"), totals, by, null_safe=True)
    return items.withColumn("support", F.col("baskets") / F.col("total_baskets"))


def find_distinctive_items(
    baskets: DataFrame, label_col: str, min_support: float, count: int
) -> DataFrame:
    """Return the top ``count`` items per group by the ratio of ``support`` to ``overall_support``."""
    counts = materialize(item_counts(baskets, [label_col]))
    overall_counts = counts.groupBy("item").agg(F.sum("baskets").alias("_everywhere"))
    total_baskets = collect_aggregates(
        counts.filter(F.col("item").isNull()), F.sum("baskets")
    )[0]
    frequent = (
        compute_item_support(counts, [label_col])
        .filter(F.col("support") >= min_support)
        .join(overall_counts, "item")
    )
    with_sort_key = frequent.withColumn(
        "_affinity", fraction_sort_key(F.col("baskets"), F.col("_everywhere"))
    )
    overall_support = F.col("_everywhere") / total_baskets
    return top_per_group(
        with_sort_key, [label_col], [F.desc("_affinity"), "item"], count, "item_rank"
    ).select(
        label_col,
        "item_rank",
        "item",
        "support",
        overall_support.alias("overall_support"),
        (F.col("support") / overall_support).alias("affinity"),
    )


def recommend_items(
    baskets: DataFrame, labels: DataFrame, pair_rules: DataFrame, count: int
) -> DataFrame:
    """Recommend up to ``count`` items each customer has never bought, using their group's one-to-one rules.

    ``labels`` contains (customer, label) rows. A rule applies if the customer has bought its ``trigger_item`` but not
    its ``offered_item``. Each recommendation is ranked by, and returned with, its highest-lift applicable rule.
    """
    customer_col, label_col = labels.columns
    pairs = pair_rules.withColumns(
        {"offered_item": F.col("consequent")[0], "trigger_item": F.col("antecedent")[0]}
    )
    # A single rank per rule encodes the ordering by exact lift and both tie-breakers.
    rule_rank = F.row_number().over(
        Window.partitionBy(label_col).orderBy(
            lift_sort_key().desc(), "offered_item", "trigger_item"
        )
    )
    rules = materialize(
        pairs.select(label_col, rule_rank.alias("_rule"), *_OFFER_COLUMNS)
    )

    # Collect only items that occur in a rule, so the array stays small even for the most active customer.
    join = partial(join_lookup, lookup_bytes=measure_size_in_bytes(rules))
    rule_items = rules.select(
        F.explode(F.array("trigger_item", "offered_item")).alias("item")
    ).distinct()
    relevant = join(
        baskets.select(customer_col, F.explode_outer("items").alias("item")),
        rule_items,
        ["item"],
        "left_semi",
    )
    purchased = (
        relevant.groupBy(customer_col)
        .agg(F.collect_set("item").alias("_owned"))
        .join(labels, customer_col)
    )
    triggered = join(
        purchased.withColumn("trigger_item", F.explode("_owned")),
        rules,
        [label_col, "trigger_item"],
    )
    applicable = triggered.filter(~F.array_contains("_owned", F.col("offered_item")))
    best_rules = applicable.groupBy(customer_col, label_col, "offered_item").agg(
        F.min("_rule").alias("_rule")
    )
    top_offers = top_per_group(
        best_rules.drop("offered_item"), [customer_col], ["_rule"], count, "offer_rank"
    )
    return join(top_offers, rules, [label_col, "_rule"]).select(
        customer_col, "offer_rank", label_col, *_OFFER_COLUMNS
    )
