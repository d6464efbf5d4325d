"""Market basket analysis jobs: segment purchase patterns, association rules and product recommendations."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import run_in_parallel, create_local_df, materialize
from aislewise.functions.baskets import ITEM_PARSERS
from aislewise.operators.baskets.holdout import split_by_time
from aislewise.operators.baskets.items import (
    find_distinctive_items,
    recommend_items,
    build_item_vocabulary,
)
from aislewise.operators.baskets.itemsets import mine_frequent_itemsets
from aislewise.operators.baskets.rules import (
    RULE_SIDES,
    generate_association_rules,
    get_top_rules,
    with_interest_measures,
)
from aislewise.operators.baskets.stability import (
    RULE_COUNT_COLUMNS,
    TEST,
    TRAIN,
    evaluate_rule_stability,
)
from aislewise.operators.baskets.top_rules import mine_top_rule_candidates
from aislewise.operators.columns import stack, union_all
from aislewise.operators.duplicates import DuplicateKeySplit
from aislewise.operators.joins import join_lookup
from aislewise.operators.quality import verify_unique
from aislewise.plans.inputs import (
    read_raw_baskets,
    segment_baskets,
    read_segment_labels,
    with_items,
)
from aislewise.plans.settings import CUSTOMER_KEY
from aislewise.sources.files import read_table
from aislewise.sources.outputs import OutputFolder
from aislewise.sources.schemas import (
    BASKETS,
    PRODUCT_MAPPING,
    SEGMENT_CATALOG,
    SEGMENTS,
)

TIERS = ("strict", "loose")
TRAINING_SHARE = Fraction(4, 5)

# The test split has fewer baskets, so its rules need a higher minimum support to be reliable.
HOLDOUT_SUPPORTS = {TRAIN: 0.02, TEST: 0.05}


def basket_item_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the item names and their frequencies for each of the three basket parsers."""
    parser_exprs = {
        name: {"items": parse(F.col("list_of_goods"))}
        for name, parse in ITEM_PARSERS.items()
    }
    return build_item_vocabulary(
        stack(read_raw_baskets(spark, data_dir), [], parser_exprs, "parser"), ["parser"]
    )


def basket_coverage(
    baskets_df: DataFrame, labels_df: DataFrame, label: str
) -> DataFrame:
    """Count ``customers``, ``buyers``, ``baskets`` and the top buyer's baskets per ``label``.

    The result always includes a null-label row for baskets that belong to no group.
    """
    counts_df = baskets_df.groupBy(CUSTOMER_KEY).agg(F.count("*").alias("_baskets"))
    customers_df = labels_df.select(
        CUSTOMER_KEY, label, F.lit(True).alias("_listed")
    ).join(counts_df, CUSTOMER_KEY, "full")
    null_label_df = create_local_df(
        labels_df.sparkSession, [[None]], labels_df.select(label).schema
    )
    buyer_baskets = F.when(F.col(CUSTOMER_KEY).isNotNull(), F.col("_baskets"))
    zero = F.lit(0)
    grouped = union_all([customers_df, null_label_df]).groupBy(label)
    return grouped.agg(
        F.count("_listed").alias("customers"),
        F.count(buyer_baskets).alias("buyers"),
        F.coalesce(F.sum("_baskets"), zero).alias("baskets"),
        F.coalesce(F.max(buyer_baskets), zero).alias("top_buyer_baskets"),
    )


def segment_basket_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count baskets and buyers per segment, plus baskets with no segment, excluding duplicated invoice IDs."""
    baskets_df = DuplicateKeySplit(
        read_table(spark, data_dir, BASKETS).select("invoice_id", CUSTOMER_KEY),
        ["invoice_id"],
    ).others()
    coverage_df = basket_coverage(
        baskets_df, read_table(spark, data_dir, SEGMENTS), "segment"
    )
    segment_name = F.coalesce("segment", F.lit("(none)")).alias("segment")
    return coverage_df.select(
        segment_name,
        F.col("segment").isNotNull().alias("labelled"),
        *coverage_df.drop("segment").columns,
    )


def segment_item_affinity(
    spark: SparkSession, data_dir: str, min_support: float = 0.05, count: int = 10
) -> DataFrame:
    """Find the products that distinguish each segment, rather than those popular across all segments."""
    items_df = find_distinctive_items(
        segment_baskets(spark, data_dir), "segment", min_support, count
    )
    return items_df.withColumnRenamed("support", "segment_support")


def segment_frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = 0.05
) -> DataFrame:
    """Mine all frequent itemsets in each segment's baskets."""
    itemsets_df = mine_frequent_itemsets(
        segment_baskets(spark, data_dir), ["segment"], min_support
    )
    return itemsets_df.select(
        "segment",
        "itemset",
        F.size("itemset").alias("itemset_size"),
        "baskets",
        "support",
    )


def association_rule_metrics(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.2,
) -> DataFrame:
    """Mine all store-wide rules, including multi-item consequents, with the full set of interest measures."""
    itemsets_df = mine_frequent_itemsets(
        with_items(read_raw_baskets(spark, data_dir)), [], min_support
    )
    rules_df = with_interest_measures(
        generate_association_rules(itemsets_df, [], min_confidence)
    )
    support_cols = ["antecedent_support", "consequent_support", "support"]
    return rules_df.select(
        *RULE_SIDES,
        *support_cols,
        "confidence",
        "lift",
        "leverage",
        "conviction",
        "zhang",
    )


def segment_lift_rules(
    spark: SparkSession, data_dir: str, min_support: float = 0.2, count: int = 30
) -> DataFrame:
    """Find each segment's top rules with lift >= 1 among its high-support itemsets."""
    return mine_lift_rules(
        segment_baskets(spark, data_dir), "segment", min_support, count
    )


def mine_lift_rules(
    baskets_df: DataFrame, label: str, min_support: float = 0.2, count: int = 30
) -> DataFrame:
    """Return the top ``count`` rules with lift >= 1 per ``label`` from baskets with an ``items`` column."""
    return get_top_rules(
        mine_top_rule_candidates(
            baskets_df, [label], [min_support], count, min_lift=1.0
        ),
        [label],
        count,
    )


def category_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.05,
    min_confidence: float = 0.1,
    count: int = 10,
) -> DataFrame:
    """Map products to their categories and find each segment's strongest cross-category rules."""
    taxonomy_df = read_table(spark, data_dir, PRODUCT_MAPPING)
    itemsets_df = mine_frequent_itemsets(
        segment_baskets(spark, data_dir), ["segment"], min_support, taxonomy=taxonomy_df
    )
    return get_top_rules(
        generate_association_rules(itemsets_df, ["segment"], min_confidence),
        ["segment"],
        count,
    )


def customer_rule_offers(
    spark: SparkSession,
    data_dir: str,
    min_support: float = 0.02,
    min_confidence: float = 0.2,
    count: int = 3,
) -> DataFrame:
    """Recommend products a customer has not yet bought, using their segment's item-to-item rules."""
    itemsets_df = mine_frequent_itemsets(
        segment_baskets(spark, data_dir), ["segment"], min_support, max_size=2
    )
    rules_df = generate_association_rules(
        itemsets_df, ["segment"], min_confidence, min_lift=1.0
    )
    return recommend_items(
        with_items(read_raw_baskets(spark, data_dir)),
        read_segment_labels(spark, data_dir),
        rules_df,
        count,
    )


def segment_campaign_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.5,
    count: int = 10,
) -> DataFrame:
    """Drop invoices with duplicated IDs and find each catalogued segment's top rules at its two support thresholds.

    Each segment is mined once, at its lower threshold. Writes the ``dropped_invoices`` and ``segment_baskets`` reports.
    """
    catalog_df = read_table(spark, data_dir, SEGMENT_CATALOG)
    invoice_split = DuplicateKeySplit(read_raw_baskets(spark, data_dir), ["invoice_id"])
    selected_cols = ["invoice_id", "segment", "list_of_goods"]
    # Both joins may shuffle all baskets, so materialize the result once for rule mining and the two checks.
    labelled_df = materialize(
        join_lookup(
            invoice_split.others(),
            read_segment_labels(spark, data_dir),
            [CUSTOMER_KEY],
            "left",
        ).select(*selected_cols)
    )

    def validate_and_write_reports() -> None:
        verify_unique(labelled_df, "invoice_id")
        counts_df = labelled_df.groupBy("segment").agg(F.count("*").alias("baskets"))
        counts_df = (
            catalog_df.select("segment").join(counts_df, "segment", "left").fillna(0)
        )
        OutputFolder(spark, output_dir).write(
            csv={"dropped_invoices": invoice_split.groups, "segment_baskets": counts_df}
        )

    return run_in_parallel(
        spark,
        [
            lambda: campaign_rules(labelled_df, catalog_df, min_confidence, count),
            validate_and_write_reports,
        ],
    )[0]


def campaign_rules(
    baskets_df: DataFrame,
    catalog_df: DataFrame,
    min_confidence: float = 0.5,
    count: int = 10,
) -> DataFrame:
    """Mine the top ``count`` rules per ``segment`` and tier from raw baskets, at the catalog's support thresholds."""
    support_cols = [F.col(f"{tier}_support") for tier in TIERS]
    catalog_df = catalog_df.select("segment", *support_cols)
    matched_df = with_items(join_lookup(baskets_df, catalog_df, ["segment"]))
    rules_df = mine_top_rule_candidates(
        matched_df, catalog_df.columns, support_cols, count, min_confidence
    )
    tiered_df = stack(
        rules_df,
        rules_df.columns,
        {tier: {"_floor": F.col(f"{tier}_support")} for tier in TIERS},
        "tier",
    )
    return get_top_rules(
        tiered_df.filter(F.col("support") >= F.col("_floor")),
        ["segment", "tier"],
        count,
    )


def rule_stability_holdout(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_confidence: float = 0.2,
    listed_support: float = HOLDOUT_SUPPORTS[TEST],
) -> DataFrame:
    """Mine rules on the earliest 80% of each segment's baskets and evaluate their lift on the holdout.

    Writes the ``training_itemsets`` and ``training_rules`` that meet ``listed_support`` (none if it exceeds 1), and
    the ``top_rules`` of both splits. Rule counts that overflow 64 bits are null. Missing input gives an empty result.
    """
    labels_df = read_segment_labels(spark, data_dir, "empty")
    order_cols = ["purchased_at", "invoice_id", "list_of_goods"]
    split = split_by_time(
        read_raw_baskets(spark, data_dir, "empty"),
        labels_df,
        order_cols,
        TRAINING_SHARE,
    )
    baskets_df = with_items(split.baskets).withColumn(
        "part", F.when(F.col("is_early"), TRAIN).otherwise(TEST)
    )

    tables = evaluate_rule_stability(
        baskets_df, "segment", HOLDOUT_SUPPORTS, min_confidence, 10, listed_support
    )._asdict()
    comparison_df = tables.pop("comparison").withColumn("_compared", F.lit(True))
    OutputFolder(spark, output_dir).write(parquet=tables)

    sizes_df = split.sizes.toDF("segment", "train_baskets", "test_baskets")
    count_exprs = {
        name: F.when(F.col("_compared"), F.col(name)).otherwise(0)
        for name in RULE_COUNT_COLUMNS
    }
    return (
        sizes_df.join(comparison_df, "segment", "left")
        .withColumns(count_exprs)
        .drop("_compared")
    )
