"""Mine all association rules per group: one row per rule where feasible, otherwise a lossless condensed form.

A single 40-item basket in a tiny group yields about 10**19 rules, so such a group's rules are stored as *equivalence
classes*. A class is defined by its ``antecedent_items`` and ``consequent_items``. Its rules are all pairs of disjoint,
non-empty subsets of the two lists that occur in the same baskets as the full lists, and they have identical metrics.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.execution import materialize, collect_aggregates, compute_task_count
from aislewise.operators.baskets.itemsets import (
    mine_itemsets_from_chunks,
    materialize_basket_chunks,
)
from aislewise.operators.baskets.rule_classes import BasketBitmapIndex
from aislewise.operators.baskets.rules import (
    RULE_SIDES,
    generate_association_rules,
    score_and_filter_rules,
)
from aislewise.operators.baskets.top_rules import (
    RULE_FIELDS,
    is_tiny_group,
    mine_tiny_group_top_rules,
)
from aislewise.operators.joins import JoinType, join_lookup

MAX_LISTED_RULES = 100_000_000
NUM_EXAMPLE_RULES = 1_000

_SPLITS_PER_TASK = (100_000, 5_000_000)


class RuleMiningResult(NamedTuple):
    """The ``rules`` of all groups, and a per-group ``summary`` of ``best_lift``, ``rule_count`` and ``all_listed``.

    If ``all_listed`` is false, ``classes`` represents all of the group's rules, ``rules`` holds the strongest as
    examples, and ``item_holders`` maps each item to the baskets that contain it. Counts are decimal strings because
    they can overflow every numeric type.
    """

    rules: DataFrame
    classes: DataFrame
    item_holders: DataFrame
    summary: DataFrame


def mine_all_rules(
    baskets: DataFrame,
    by: Sequence[str],
    min_support: float,
    min_confidence: float,
    most_listed: int = MAX_LISTED_RULES,
) -> RuleMiningResult:
    """Enumerate each group's association rules.

    A tiny group's rules are counted first, and returned as equivalence classes if there are more than ``most_listed``.
    """
    chunks = materialize_basket_chunks(baskets, by)

    def filter_chunks(groups: DataFrame, how: JoinType = "left_semi") -> DataFrame:
        return join_lookup(chunks, groups.select(*by), by, how, null_safe=True)

    tiny_groups = materialize(
        chunks.groupBy(*by)
        .agg(is_tiny_group(F.sum("_size"), min_support).alias("_tiny"))
        .where("_tiny")
    )
    classes = materialize(
        _mine_rule_classes(filter_chunks(tiny_groups), by, min_support, min_confidence)
    )
    over_limit = materialize(
        _summarize_rule_classes(classes, by).where(
            F.col("rule_count").cast("double") > most_listed
        )
    )

    itemsets = _repartition_by_split_count(
        mine_itemsets_from_chunks(
            filter_chunks(over_limit, "left_anti"), by, min_support
        )
    )
    rules = generate_association_rules(itemsets, by, min_confidence)
    summary = rules.groupBy(*by).agg(
        F.max("lift").alias("best_lift"),
        F.count("*").cast("string").alias("rule_count"),
    )
    examples = mine_tiny_group_top_rules(
        filter_chunks(over_limit), by, [min_support], NUM_EXAMPLE_RULES, min_confidence
    )
    classes = join_lookup(
        classes, over_limit.select(*by), by, "left_semi", null_safe=True
    )
    return RuleMiningResult(
        rules.unionByName(examples),
        classes.withColumnsRenamed({side: f"{side}_items" for side in RULE_SIDES}),
        _build_item_covers(filter_chunks(over_limit), by),
        summary.withColumn("all_listed", F.lit(True)).unionByName(
            over_limit.withColumn("all_listed", F.lit(False))
        ),
    )


def _repartition_by_split_count(itemsets: DataFrame) -> DataFrame:
    """Size partitions by the number of antecedent/consequent splits, which can be thousands of times the row count."""
    num_splits = int(
        collect_aggregates(itemsets, F.sum(F.pow(2, F.size("itemset"))))[0] or 0
    )
    num_tasks = compute_task_count(itemsets.sparkSession, num_splits, *_SPLITS_PER_TASK)
    return itemsets if num_tasks == 1 else materialize(itemsets.repartition(num_tasks))


def _mine_rule_classes(
    chunks: DataFrame, by: Sequence[str], min_support: float, min_confidence: float
) -> DataFrame:
    schema = StructType(
        [
            *chunks.select(*by).schema,
            *RULE_FIELDS,
            StructField("rule_count", StringType()),
        ]
    )

    def mine_group(group: pa.Table) -> pa.Table:
        key = group.select(by).to_pylist()[0]
        index = BasketBitmapIndex.of(group.to_pylist())
        classes = index.classes(min_support, min_confidence)
        rows = [
            key | rule_class._asdict() | {"rule_count": str(Decimal(count))}
            for rule_class, count in classes
        ]
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))

    return score_and_filter_rules(
        chunks.groupBy(*by).applyInArrow(mine_group, schema),
        [*by, "rule_count"],
        min_confidence,
        0.0,
    )


def _summarize_rule_classes(classes: DataFrame, by: Sequence[str]) -> DataFrame:
    @F.arrow_udf("string")
    def sum_rule_counts(groups: pa.Array) -> pa.Array:
        sums = (
            sum(int(Decimal(term["rule_count"])) * term["times"] for term in terms)
            for terms in groups.to_pylist()
        )
        return pa.array([str(Decimal(total)) for total in sums], pa.string())

    histogram = classes.groupBy(*by, "rule_count").agg(
        F.count("*").alias("times"), F.max("lift").alias("lift")
    )
    total = sum_rule_counts(F.collect_list(F.struct("rule_count", "times")))
    return histogram.groupBy(*by).agg(
        F.max("lift").alias("best_lift"), total.alias("rule_count")
    )


def _build_item_covers(chunks: DataFrame, by: Sequence[str]) -> DataFrame:
    schema = StructType(
        [
            *chunks.select(*by).schema,
            *StructType.fromDDL("item string, holders array<int>"),
        ]
    )

    def build_group_covers(group: pa.Table) -> pa.Table:
        key = group.select(by).to_pylist()[0]
        index = BasketBitmapIndex.of(group.to_pylist())
        rows = [
            key | {"item": item, "holders": basket_indices}
            for item, basket_indices in index.holders().items()
        ]
        return pa.Table.from_pylist(rows, to_arrow_schema(schema))

    return chunks.groupBy(*by).applyInArrow(build_group_covers, schema)
