"""Exact quantiles for columns of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module avoids shuffling the raw
values: each pass builds a histogram and keeps the few buckets that contain a target rank, and the next pass
refines only those. Two passes are usually enough for a hundred million values, and four for any table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.execution import materialize, collect_aggregates, size_in_bytes_agg
from aislewise.functions.numeric import clamp
from aislewise.operators.columns import melt_numeric
from aislewise.operators.joins import join_lookup

QUARTILES = {"q1": 0.25, "median_value": 0.5, "q3": 0.75}
BUCKETS_PER_SPLIT = 4096

# Buckets with at most this many rows are sorted instead of being split further.
ROWS_PER_SORT = 262_144


class Quartiles(NamedTuple):
    """The quartiles of one column."""

    q1: float
    median: float
    q3: float

    def fences(self, multiplier: float) -> tuple[float, float]:
        """Return the Tukey fences ``q1 - multiplier * IQR`` and ``q3 + multiplier * IQR``."""
        margin = multiplier * (self.q3 - self.q1)
        return self.q1 - margin, self.q3 + margin


def column_quartiles(df: DataFrame, columns: Sequence[str]) -> dict[str, Quartiles]:
    """Compute the exact quartiles of each column that has non-null values."""
    rows = exact_quantiles(
        melt_numeric(df, columns), ["column_no"], QUARTILES
    ).collect()
    return {columns[index]: Quartiles(*quartiles) for index, *quartiles in sorted(rows)}


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Mapping[str, float],
    value: str = "value",
    bits: int = 9,
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each named probability in ``quantiles``.

    The quantile ``p`` lies at position ``p * (n - 1)`` of a group's ``n`` sorted non-null values and is
    interpolated linearly between the two adjacent values. The first pass buckets values by their most significant
    ``bits``. More bits create more buckets but can save a pass, which is worthwhile when there are few groups.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    buckets = _find_quantile_buckets(
        values.withColumn("_base", F.lit(0)),
        by,
        _coarse_bucket(bits),
        quantiles,
        first_pass=True,
    )
    while True:
        buckets = materialize(buckets)
        max_unresolved_agg = F.max(
            F.when(F.col("_low") < F.col("_high"), F.col("_rows"))
        )
        max_unresolved_rows, size_bytes = collect_aggregates(
            buckets, max_unresolved_agg, size_in_bytes_agg(buckets)
        )
        if max_unresolved_rows is None:
            break
        candidates = join_lookup(
            values, buckets, by, null_safe=True, lookup_bytes=size_bytes
        )
        candidates = candidates.filter(
            F.col("_value").between(F.col("_low"), F.col("_high"))
        )
        buckets = _find_quantile_buckets(
            candidates.withColumnRenamed("_below", "_base"),
            by,
            _fine_bucket(),
            quantiles,
        )
        if max_unresolved_rows <= ROWS_PER_SORT:
            break
    return buckets.groupBy(*by).agg(
        *[_interpolate(share).alias(name) for name, share in quantiles.items()]
    )


def _coarse_bucket(bits: int) -> Column:
    """Bucket values by rounding to ``bits`` significant bits (Veltkamp splitting), without needing their range."""
    value = clamp(F.col("_value"), -1e290, 1e290)
    scaled = value * (2.0 ** (53 - bits) + 1)
    return scaled - (scaled - value)


def _fine_bucket() -> Column:
    """Return the value's equal-width sub-bucket, or the value itself if its bucket is small enough to sort."""
    value = F.col("_value")
    low = F.col("_low")
    high = F.col("_high")
    sub_bucket = F.when(
        value > low, F.rint((value - low) / (high - low) * BUCKETS_PER_SPLIT)
    )
    return F.when(F.col("_rows") <= ROWS_PER_SORT, value).otherwise(sub_bucket)


def _find_quantile_buckets(
    values: DataFrame,
    by: Sequence[str],
    bucket: Column,
    quantiles: Mapping[str, float],
    first_pass: bool = False,
) -> DataFrame:
    """Return the buckets containing a target rank, with their bounds, row count, preceding row count and group size."""
    parent_keys = [*by, "_base"] if first_pass else [*by, "_base", "_total"]
    histogram = (
        values.groupBy(*parent_keys, bucket.alias("_bucket"))
        .agg(
            F.count("*").alias("_rows"),
            F.min("_value").alias("_low"),
            F.max("_value").alias("_high"),
        )
        .repartition(*by)
    )
    parent_window = Window.partitionBy(*parent_keys)
    rows_below = (
        F.col("_base")
        + F.sum("_rows").over(parent_window.orderBy("_low"))
        - F.col("_rows")
    )
    total = F.sum("_rows").over(parent_window) if first_pass else F.col("_total")
    buckets = histogram.select(
        *by, "_low", "_high", "_rows", rows_below.alias("_below"), total.alias("_total")
    )
    return buckets.filter(reduce(or_, map(_contains_quantile_rank, quantiles.values())))


def _quantile_position(share: float) -> Column:
    return (F.col("_total") - 1) * float(share)


def _contains_quantile_rank(share: float) -> Column:
    """Check whether a bucket contains the floor or ceiling of the quantile's position."""
    offset = _quantile_position(share) - F.col("_below")
    return (offset > -1) & (offset < F.col("_rows"))


def _interpolate(share: float) -> Column:
    adjacent = F.when(_contains_quantile_rank(share), F.col("_low"))
    return F.min(adjacent) + (F.max(adjacent) - F.min(adjacent)) * F.max(
        _quantile_position(share) % 1
    )
