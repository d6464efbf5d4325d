"""Row numbering and top-N selection."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize
from aislewise.operators.joins import join_lookup

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, by: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so large groups do not cause skew.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    )
    return ranked.filter(F.col(rank_col) <= n)


def top_rows(df: DataFrame, order: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``."""
    top_df = df.orderBy(*order).limit(n).coalesce(1).sortWithinPartitions(*order)
    return top_df.withColumn(
        rank_col, (F.monotonically_increasing_id() + 1).cast("int")
    )


def with_position(
    df: DataFrame,
    order: SortOrder,
    position_col: str = "position",
    tasks: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number in the given order, with each task sorting only its own range partition.

    The sorted partitions are checkpointed because their boundaries are sampled. A row's position is its position
    within its partition plus the sizes of the preceding partitions. Ties are numbered in arbitrary order.
    ``tasks`` sets the number of partitions, which otherwise comes from the session configuration.
    """
    # Include the input partition ID in the range key so that a long run of ties can span several partitions.
    repartition_args = [tasks, *order, "_origin"] if tasks else [*order, "_origin"]
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*repartition_args)
        .sortWithinPartitions(*order)
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = [
        (partition_id, start - first_id)
        for (partition_id, first_id, _), start in zip(partition_stats, starts)
    ]
    joined = sorted_df.join(
        F.broadcast(
            create_local_df(df.sparkSession, offsets, "_range int, _shift long")
        ),
        "_range",
    )
    return joined.select(
        *df.columns, (F.col("_serial") + F.col("_shift")).alias(position_col)
    )


def with_group_row_number(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    position_col: str = "position",
    size_col: str = "group_size",
) -> DataFrame:
    """Add a 1-based row number per group and the group size. Unlike a window, this splits large groups across tasks."""
    numbered = with_position(df, [*by, *order], position_col)
    groups = materialize(
        numbered.groupBy(*by).agg(
            F.min(position_col).alias("_first"), F.count("*").alias(size_col)
        )
    )
    joined = join_lookup(numbered, groups, by, null_safe=True)
    return joined.select(
        *df.columns,
        (F.col(position_col) - F.col("_first") + 1).alias(position_col),
        size_col,
    )
