"""Time-based holdout split of each group's baskets, without a full sort."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import materialize, measure_size_in_bytes
from aislewise.functions.dates import utc_date
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import with_group_row_number


class Split(NamedTuple):
    """The ``baskets`` with their label and ``is_early`` flag, and the early and late split ``sizes`` per label."""

    baskets: DataFrame
    sizes: DataFrame


def split_by_time(
    baskets: DataFrame, labels: DataFrame, order_by: Sequence[str], fraction: Fraction
) -> Split:
    """Flag exactly the first ``fraction`` (rounded down) of each label's baskets as early, ordered by ``order_by``.

    ``order_by`` must start with a non-null timestamp column. ``labels`` holds (customer, label) rows; baskets of other
    customers are dropped. Daily counts determine each label's cutoff day, and only that day's baskets are sorted.
    """
    customer_col, label_col = labels.columns
    label_bytes = measure_size_in_bytes(labels)

    def join_labels(df: DataFrame) -> DataFrame:
        return join_lookup(df, labels, [customer_col], lookup_bytes=label_bytes)

    dated = baskets.withColumn("_day", utc_date(F.col(order_by[0])))
    day = F.col("_day")
    cutoff_day = F.col("_cut_day")
    cutoffs = materialize(
        _compute_cutoffs(
            join_labels(dated.select(customer_col, "_day")), label_col, fraction
        )
    )
    cutoff_bytes = measure_size_in_bytes(cutoffs)

    def join_cutoffs(df: DataFrame) -> DataFrame:
        return join_lookup(
            join_labels(df),
            cutoffs.select(label_col, "_cut_day", "_quota"),
            [label_col],
            lookup_bytes=cutoff_bytes,
        )

    # Filter to the cutoff days before joining the labels to keep that second join small.
    on_cutoff_days = join_lookup(
        dated,
        cutoffs.select(cutoff_day.alias("_day")),
        ["_day"],
        "left_semi",
        lookup_bytes=cutoff_bytes,
    )
    ranked = with_group_row_number(
        materialize(join_cutoffs(on_cutoff_days).filter(day == cutoff_day)),
        [label_col],
        order_by,
    )
    output_cols = [*baskets.columns, label_col]
    by_position = ranked.select(
        *output_cols, (F.col("position") <= F.col("_quota")).alias("is_early")
    )
    by_day = (
        join_cutoffs(dated)
        .filter(day != cutoff_day)
        .select(*output_cols, (day < cutoff_day).alias("is_early"))
    )
    return Split(
        by_day.union(by_position),
        cutoffs.select(label_col, "early_baskets", "late_baskets"),
    )


def _compute_cutoffs(
    baskets: DataFrame, label_col: str, fraction: Fraction
) -> DataFrame:
    """Return the day of each label's first late basket, and the number of early baskets on that day as ``_quota``."""
    window = Window.partitionBy(label_col)
    daily_count = F.col("count")
    total = F.sum(daily_count).over(window)
    early_count = F.call_function(
        "div", total * fraction.numerator, F.lit(fraction.denominator)
    )
    prior_count = F.sum(daily_count).over(window.orderBy("_day")) - daily_count
    columns = {
        "early_baskets": early_count,
        "late_baskets": total - early_count,
        "_quota": early_count - prior_count,
    }
    counts = baskets.groupBy(label_col, "_day").count().withColumns(columns)
    return counts.filter(F.col("_quota").between(0, daily_count - 1)).withColumnRenamed(
        "_day", "_cut_day"
    )
