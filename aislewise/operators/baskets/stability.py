"""Rule stability: check whether the rules mined from each group's training baskets also hold in its test baskets."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.execution import materialize
from aislewise.functions.codes import recode
from aislewise.operators.baskets.itemsets import (
    mine_itemsets_from_chunks,
    materialize_basket_chunks,
)
from aislewise.operators.baskets.rule_classes import BasketBitmapIndex, BasketSubset
from aislewise.operators.baskets.rules import (
    generate_association_rules,
    compare_rules,
    get_top_rules,
)
from aislewise.operators.baskets.top_rules import (
    TINY_GROUP_BASKETS,
    is_tiny_group,
    mine_tiny_group_top_rules,
)
from aislewise.operators.joins import join_lookup

TRAIN, TEST = "train", "test"
RULE_COUNT_COLUMNS = ("train_rules", "test_rules", "shared_rules")

_COMPARISON_SCHEMA = pa.schema(
    dict.fromkeys(RULE_COUNT_COLUMNS, pa.int64())
    | {"mean_lift_difference": pa.float64()}
)


class StabilityResult(NamedTuple):
    """The ``comparison`` per group with rules, each split's ``top_rules``, and the training itemsets and rules."""

    comparison: DataFrame
    top_rules: DataFrame
    training_itemsets: DataFrame
    training_rules: DataFrame


def evaluate_rule_stability(
    baskets: DataFrame,
    label_col: str,
    min_supports: Mapping[str, float],
    min_confidence: float,
    count: int,
    min_output_support: float = math.inf,
) -> StabilityResult:
    """Mine each group's train and test splits (``part``) at their own minimum supports and compare the rules.

    Training itemsets and rules are returned if they meet ``min_output_support``. A tiny group's other rules are
    counted by equivalence class rather than enumerated. Counts that overflow a 64-bit integer are null.
    """
    by = [label_col, "part"]
    is_train = F.col("part") == TRAIN
    min_support = recode(F.col("part"), min_supports)
    chunks = materialize_basket_chunks(baskets, by)
    sizes = chunks.groupBy(*by).agg(F.sum("_size").alias("_size"))
    has_tiny_split = F.bool_or(is_tiny_group(F.col("_size"), min_support)) & (
        F.sum("_size") <= TINY_GROUP_BASKETS
    )
    chunks = join_lookup(
        chunks,
        materialize(sizes.groupBy(label_col).agg(has_tiny_split.alias("_tiny"))),
        [label_col],
    )
    is_tiny, min_output_support = F.col("_tiny"), max(
        min_output_support, min_supports[TRAIN]
    )

    mining_support = F.when(is_tiny, min_output_support).otherwise(min_support)
    itemsets = mine_itemsets_from_chunks(
        chunks.where(is_train | ~is_tiny), [*by, "_tiny"], mining_support
    )
    rules = materialize(
        generate_association_rules(itemsets, [*by, "_tiny"], min_confidence)
    )
    regular_rules = rules.where(~is_tiny).drop("_tiny")

    schema = StructType(
        [chunks.schema[label_col], *from_arrow_schema(_COMPARISON_SCHEMA)]
    )
    tiny_groups = chunks.where(is_tiny).groupBy(label_col)
    tiny_comparison = tiny_groups.applyInArrow(
        lambda group: _compare_rule_classes(
            group, label_col, min_supports, min_confidence
        ),
        schema,
    )
    tiny_top_rules = mine_tiny_group_top_rules(
        chunks.where(is_tiny), by, [min_support], count, min_confidence
    )
    return StabilityResult(
        compare_rules(
            regular_rules.where(is_train), regular_rules.where(~is_train), [label_col]
        ).unionByName(tiny_comparison),
        get_top_rules(regular_rules.unionByName(tiny_top_rules), by, count),
        *(
            df.where(is_train & (F.col("support") >= min_output_support)).drop("_tiny")
            for df in (itemsets, rules)
        ),
    )


def _compare_rule_classes(
    group: pa.Table,
    label_col: str,
    min_supports: Mapping[str, float],
    min_confidence: float,
) -> pa.Table:
    chunks = sorted(group.to_pylist(), key=lambda chunk: chunk["part"] == TEST)
    num_train, num_test = (
        sum(chunk["_size"] for chunk in chunks if chunk["part"] == split)
        for split in (TRAIN, TEST)
    )
    train = BasketSubset(2**num_train - 1, min_supports[TRAIN])
    test = BasketSubset((2**num_test - 1) << num_train, min_supports[TEST])
    index = BasketBitmapIndex.of(chunks)

    classes = [
        list(index.rule_counts(subsets, min_confidence))
        for subsets in ([train], [test], [test, train])
    ]
    totals = [sum(count for _, _, count in class_counts) for class_counts in classes]
    weighted_diffs = [
        count / totals[-1] * abs(1 - test.lift(*covers) / train.lift(*covers))
        for *covers, count in classes[-1]
    ]
    metrics = [
        *(total if total < 2**63 else None for total in totals),
        math.fsum(weighted_diffs) if weighted_diffs else None,
    ]
    return pa.table(
        [[metric] for metric in metrics], schema=_COMPARISON_SCHEMA
    ).add_column(0, label_col, group[label_col][:1])
