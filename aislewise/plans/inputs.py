"""Input table readers and filters shared by multiple jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import spread
from aislewise.functions.baskets import quoted_items
from aislewise.functions.customers import is_trade_customer
from aislewise.operators.joins import join_lookup
from aislewise.plans.settings import CUSTOMER_KEY
from aislewise.sources.files import IfMissing, read_table
from aislewise.sources.schemas import BASKETS, CUSTOMERS, SEGMENTS, Table


def households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer table, excluding trade customers."""
    return read_table(spark, data_dir, CUSTOMERS).filter(~is_trade_customer())


def read_segment_labels(
    spark: SparkSession, data_dir: str, if_missing: IfMissing = "error"
) -> DataFrame:
    """Read the customer ID and ``segment`` for customers with a non-null segment."""
    return read_table(
        spark, data_dir, SEGMENTS.only(CUSTOMER_KEY, "segment"), if_missing
    ).filter(F.col("segment").isNotNull())


def read_segmented_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with one row per customer and inner join it to the ``segment`` labels."""
    return read_table(spark, data_dir, table).join(
        read_segment_labels(spark, data_dir), CUSTOMER_KEY
    )


def filter_unseen_customers(
    held_out: DataFrame, training: DataFrame, feature_columns: Sequence[str]
) -> DataFrame:
    """Return deduplicated held-out customers that have no missing features and are not in the training set."""
    complete = (
        held_out.select(CUSTOMER_KEY, *feature_columns)
        .dropna()
        .dropDuplicates([CUSTOMER_KEY])
    )
    return complete.join(training.select(CUSTOMER_KEY), CUSTOMER_KEY, "left_anti")


def read_raw_baskets(
    spark: SparkSession, data_dir: str, if_missing: IfMissing = "error"
) -> DataFrame:
    """Read the basket table, partitioned across all cores because parsing item lists dominates basket jobs."""
    return spread(read_table(spark, data_dir, BASKETS, if_missing))


def with_items(baskets: DataFrame) -> DataFrame:
    """Add an ``items`` column parsed from ``list_of_goods``."""
    return baskets.withColumn("items", quoted_items(F.col("list_of_goods")))


def segment_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the baskets of labelled customers with their ``segment`` and parsed ``items``, keeping duplicates."""
    return with_items(
        join_lookup(
            read_raw_baskets(spark, data_dir),
            read_segment_labels(spark, data_dir),
            [CUSTOMER_KEY],
        )
    )
