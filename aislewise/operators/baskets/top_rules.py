"""Candidates for each group's top rules, avoiding combinatorial explosion in tiny groups with long baskets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.execution import materialize
from aislewise.operators.baskets.itemsets import (
    mine_itemsets_from_chunks,
    materialize_basket_chunks,
)
from aislewise.operators.baskets.rule_classes import BasketBitmapIndex, Rule
from aislewise.operators.baskets.rules import (
    RULE_SIDES,
    generate_association_rules,
    score_and_filter_rules,
)
from aislewise.operators.joins import join_lookup

# A group is tiny if it fits in one task and its minimum support count is at most TINY_SUPPORT_BASKETS.
TINY_GROUP_BASKETS = 1_024
TINY_SUPPORT_BASKETS = 3

RULE_FIELDS = [
    StructField(name, ArrayType(StringType()) if name in RULE_SIDES else LongType())
    for name in Rule._fields
]


def mine_top_rule_candidates(
    baskets: DataFrame,
    by: Sequence[str],
    min_supports: Sequence[float | Column],
    count: int,
    min_confidence: float = 0.0,
    min_lift: float = 0.0,
) -> DataFrame:
    """Return a superset of each group's top ``count`` rules at every threshold in ``min_supports``.

    Regular groups return all their rules. Tiny groups can have exponentially many, so they return only the top ones.
    """
    min_support = F.array_min(F.array(*map(F.lit, min_supports)))
    chunks = materialize_basket_chunks(baskets, by)
    sizes = chunks.groupBy(*by).agg(F.sum("_size").alias("_size"))
    tiny_groups = materialize(
        sizes.where(is_tiny_group(F.col("_size"), min_support)).drop("_size")
    )

    def mine_all_rules(group_chunks: DataFrame) -> DataFrame:
        return generate_association_rules(
            mine_itemsets_from_chunks(group_chunks, by, min_support),
            by,
            min_confidence,
            min_lift,
        )

    if tiny_groups.isEmpty():
        return mine_all_rules(chunks)
    tiny_chunks, regular_chunks = (
        join_lookup(chunks, tiny_groups, by, how, null_safe=True)
        for how in ("left_semi", "left_anti")
    )
    return mine_all_rules(regular_chunks).unionByName(
        mine_tiny_group_top_rules(
            tiny_chunks, by, min_supports, count, min_confidence, min_lift
        )
    )


def is_tiny_group(num_baskets: Column, min_support: float | Column) -> Column:
    """Return whether a group of this size should be mined in a single task from its closed itemsets."""
    return (num_baskets <= TINY_GROUP_BASKETS) & (
        num_baskets * min_support <= TINY_SUPPORT_BASKETS
    )


def mine_tiny_group_top_rules(
    chunks: DataFrame,
    by: Sequence[str],
    min_supports: Sequence[float | Column],
    count: int,
    min_confidence: float,
    min_lift: float = 0.0,
) -> DataFrame:
    """Mine each tiny group's top ``count`` rules from its chunks at every threshold in ``min_supports``."""
    schema = StructType([*chunks.select(*by).schema, *RULE_FIELDS])

    def mine_group(group: pa.Table) -> pa.Table:
        index = BasketBitmapIndex.of(group.to_pylist())
        key = group.select(by).to_pylist()[0]
        rule_sets = (
            islice(index.rules(min_support, min_confidence), count)
            for min_support in group["_floors"][0].as_py()
        )
        return pa.Table.from_pylist(
            [key | rule._asdict() for rule in set().union(*rule_sets)],
            to_arrow_schema(schema),
        )

    top_rules = (
        chunks.withColumn("_floors", F.array(*map(F.lit, min_supports)))
        .groupBy(*by)
        .applyInArrow(mine_group, schema)
    )
    return score_and_filter_rules(top_rules, by, min_confidence, min_lift)
