"""Column profiling. Each summary covers all columns in a few shared scans and returns one row per column."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, FractionalType, NumericType

from aislewise.execution import create_local_df, materialize
from aislewise.functions.numeric import percent
from aislewise.operators.columns import (
    melt,
    melt_numeric,
    find_columns,
    stack,
    union_all,
)
from aislewise.operators.joins import join_on
from aislewise.operators.quantiles import QUARTILES, exact_quantiles
from aislewise.operators.ranking import with_group_row_number, with_position


class Moments(NamedTuple):
    """Mean, population standard deviation, minimum and maximum of one column."""

    mean: float
    deviation: float
    low: float
    high: float


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of each column that has non-null values. Constant columns have no rounding error."""
    values = melt_numeric(df, columns).dropna()
    stats = values.groupBy("column_no").agg(
        F.avg("value"), F.stddev_pop("value"), F.min("value"), F.max("value")
    )
    return {
        columns[index]: (
            Moments(mean, stddev, low, high)
            if low < high
            else Moments(low, 0.0, low, high)
        )
        for index, mean, stddev, low, high in sorted(stats.collect())
    }


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2
) -> DataFrame:
    """Return ``missing_count`` and ``missing_percent`` (rounded half to even) for each column."""
    columns = columns or df.columns
    non_null_counts = df.agg(
        F.count("*").alias("_rows"), *[F.count(name).alias(name) for name in columns]
    )
    missing_count = F.col("_rows") - F.col("value")
    return melt(non_null_counts, ["_rows"], columns).select(
        "column_name",
        missing_count.alias("missing_count"),
        F.bround(percent(missing_count, F.col("_rows")), decimals).alias(
            "missing_percent"
        ),
    )


def percent_where(condition: Column) -> Column:
    """Return an aggregate for the percentage of rows matching ``condition``, treating null as false."""
    return percent(F.count_if(condition), F.count("*"))


def describe(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute count, mean, sample stddev, range, exact quartiles and bias-corrected skewness per group and column."""
    keys = [*by, "column_name"]
    values = melt(df, by, columns)
    count = F.count("value")
    has_variance = F.min("value") < F.max("value")
    bias_correction = F.sqrt(count * (count - 1.0)) / (count - 2)
    moments = (
        _add_placeholder_rows(values, columns, by)
        .groupBy(*keys)
        .agg(
            count.alias("value_count"),
            F.avg("value").alias("mean_value"),
            F.when(
                count > 1, F.when(has_variance, F.stddev_samp("value")).otherwise(0.0)
            ).alias("std_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.when(
                count > 2,
                F.when(has_variance, F.skewness("value") * bias_correction).otherwise(
                    0.0
                ),
            ).alias("skewness"),
        )
    )
    summary = join_on(
        moments, exact_quantiles(values, keys, QUARTILES), keys, "left", null_safe=True
    )
    stat_cols = [
        "value_count",
        "mean_value",
        "std_value",
        "min_value",
        *QUARTILES,
        "max_value",
        "skewness",
    ]
    return summary.select(*keys, *stat_cols)


def approximate_profile(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact counts, approximate distinct counts (within about 2%) and approximate quartiles in one scan."""
    fractional_cols = set(find_columns(df, FractionalType))

    def build_profile_agg(name: str) -> Column:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        quartiles = F.lit(None).cast("array<double>")
        if name in fractional_cols:
            quartiles = F.percentile_approx(
                F.col(name).cast("double"), [*QUARTILES.values()], round(1 / rank_error)
            )
        return F.struct(
            F.count(name).alias("value_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(hashed, 15)).alias(
                "distinct_estimate"
            ),
            quartiles.alias("quartiles"),
        ).alias(name)

    profiles = melt(df.agg(*map(build_profile_agg, df.columns)), [], df.columns)
    quartiles = [
        F.col("value.quartiles")[index].alias(name)
        for index, name in enumerate(QUARTILES)
    ]
    return profiles.select(
        "column_name", "value.value_count", "value.distinct_estimate", *quartiles
    )


def profile_values(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Profile the value distribution of each column, of any type, within each group.

    ``row_count`` includes nulls; ``value_count``, ``distinct_count``, ``top_value`` and ``top_count`` exclude them.
    ``top_value`` is the mode as a string, with ties broken by the smallest value. ``has_negative`` is set only for
    numeric types and ``whole_numbers`` only for fractional types.
    """
    names_by_type = defaultdict(list)
    for name in columns:
        names_by_type[df.schema[name].dataType].append(name)
    return union_all(
        _profile_columns_of_type(df, names, dtype, by)
        for dtype, names in names_by_type.items()
    )


def count_combinations(
    df: DataFrame, key: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Count each combination of non-null values per ``column_set``.

    Returns ``first_key``, ``rows``, ``share`` and ``count_rank``, followed by the value columns, which are null
    where they belong to other sets. Rank ties are broken by the smaller key.
    """
    aggregates = F.min(key).alias("first_key"), F.count("*").alias("rows")
    counts_per_set = (
        df.dropna(subset=list(columns))
        .groupBy(F.lit(name).alias("column_set"), *columns)
        .agg(*aggregates)
        for name, columns in column_sets.items()
    )
    counts = materialize(union_all(counts_per_set))
    ranked = with_group_row_number(
        counts, ["column_set"], [F.desc("rows"), "first_key"], "count_rank"
    )
    totals = counts.groupBy("column_set").agg(F.sum("rows").alias("_used"))
    share = (F.col("rows") / F.col("_used")).alias("share")
    values = counts.drop("column_set", "first_key", "rows")
    with_totals = ranked.join(F.broadcast(totals), "column_set")
    return with_totals.select(
        "column_set", "first_key", "rows", share, "count_rank", *values.columns
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequency (``rows``), ``share`` and ``count_rank`` of each non-null value in each column."""
    counts = (
        melt(df, [], columns)
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("rows"))
    )
    ranked = with_position(counts, ["column_name", F.desc("rows"), "value"])
    totals = ranked.groupBy("column_name").agg(
        F.sum("rows").alias("_filled"), F.min("position").alias("_first")
    )
    return ranked.join(F.broadcast(totals), "column_name").select(
        *counts.columns,
        (F.col("rows") / F.col("_filled")).alias("share"),
        (F.col("position") - F.col("_first") + 1).alias("count_rank"),
    )


def column_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the group size (``rows``) and each column's count, mean, minimum and maximum in a single scan."""
    agg_funcs = {
        "value_count": F.count,
        "mean_value": F.avg,
        "min_value": F.min,
        "max_value": F.max,
    }
    wide_df = df.groupBy(*by).agg(
        F.count("*").alias("rows"),
        *[
            agg_func(name).alias(f"{stat}_{name}")
            for name in columns
            for stat, agg_func in agg_funcs.items()
        ],
    )
    stats_by_column = {
        name: {stat: F.col(f"{stat}_{name}") for stat in agg_funcs} for name in columns
    }
    return stack(wide_df, [*by, "rows"], stats_by_column)


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], dtype: DataType, by: Sequence[str]
) -> DataFrame:
    keys = [*by, "column_name"]
    counts = _add_placeholder_rows(
        melt(df, by, columns).groupBy(*keys, "value").count(), columns, by
    )
    value = F.col("value")
    zero = F.lit(0)
    null_flag = F.lit(None).cast("boolean")
    non_null_count = F.when(value.isNotNull(), F.col("count"))
    mode = F.min(F.when(value.isNotNull(), F.struct(-F.col("count"), value)))
    has_negative = (
        F.count_if(value < 0) > 0 if isinstance(dtype, NumericType) else null_flag
    )
    whole_numbers = (
        F.count_if(value != F.rint(value)) == 0
        if isinstance(dtype, FractionalType)
        else null_flag
    )
    return counts.groupBy(*keys).agg(
        F.coalesce(F.sum("count"), zero).alias("row_count"),
        F.coalesce(F.sum(non_null_count), zero).alias("value_count"),
        F.count(value).alias("distinct_count"),
        mode["value"].cast("string").alias("top_value"),
        F.coalesce(F.max(non_null_count), zero).alias("top_count"),
        has_negative.alias("has_negative"),
        whole_numbers.alias("whole_numbers"),
    )


def _add_placeholder_rows(
    values: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Add a null row per column so that an ungrouped summary lists every column, even for empty input."""
    if by:
        return values
    return union_all(
        [
            values,
            create_local_df(
                values.sparkSession, zip(columns), "column_name string"
            ).coalesce(1),
        ]
    )
