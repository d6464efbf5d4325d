"""Data quality checks for values, columns and keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from aislewise.execution import create_local_df, collect_aggregates
from aislewise.operators.columns import (
    melt,
    melt_numeric,
    find_columns,
    require_columns,
)
from aislewise.operators.profile import percent_where, profile_values


class DataQualityError(RuntimeError):
    """Raised when a job's output violates a constraint that downstream jobs rely on."""


def find_range_violations(
    df: DataFrame, key: str, ranges: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Return one row per value outside its column's inclusive range, with that column's violation percentage."""
    require_columns(df, [key, *ranges])
    rates = collect_aggregates(
        df,
        *[
            percent_where(~F.col(name).between(*bounds))
            for name, bounds in ranges.items()
        ],
    )
    rules = create_local_df(
        df.sparkSession,
        [(name, *bounds, rate) for (name, bounds), rate in zip(ranges.items(), rates)],
        "column_name string, _low double, _high double, column_percent double",
    )
    value = F.col("bad_value")
    side = F.when(value < F.col("_low"), "low").when(value > F.col("_high"), "high")
    with_rules = melt(df, [key], list(ranges), value="bad_value").join(
        F.broadcast(rules), "column_name"
    )
    return with_rules.select(
        key, "column_name", value, side.alias("side"), "column_percent"
    ).dropna(subset="side")


def count_above(df: DataFrame, thresholds: Mapping[str, float]) -> DataFrame:
    """Return each column's ``threshold`` and the number of ``rows`` that strictly exceed it."""
    require_columns(df, thresholds)

    def build_count_agg(name: str, threshold: float) -> Column:
        return F.struct(
            F.lit(float(threshold)).alias("threshold"),
            F.count_if(F.col(name) > threshold).alias("rows"),
        )

    counts = df.agg(
        *[
            build_count_agg(name, threshold).alias(name)
            for name, threshold in thresholds.items()
        ]
    )
    return melt(counts, [], list(thresholds)).select("column_name", "value.*")


def flag_low_information_columns(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep: Sequence[str] = (),
    semi_constant_share: float = 0.99,
    imbalanced_share: float = 0.9,
    imbalanced_max_distinct: int = 5,
) -> DataFrame:
    """Flag columns that are constant or nearly constant within a group.

    ``is_constant``: at most one distinct non-null value. ``is_semi_constant``: one value (including null) covers at
    least ``semi_constant_share`` of the rows. ``is_lopsided``: at most ``imbalanced_max_distinct`` distinct values,
    one of which covers more than ``imbalanced_share`` of the non-null rows. A column with any of these flags is
    marked ``dropped``, unless it is in ``keep``.
    """
    n_rows, n_non_null, n_top, n_distinct = map(
        F.col, ("row_count", "value_count", "top_count", "distinct_count")
    )
    top_share = F.try_divide(F.greatest(n_top, n_rows - n_non_null), n_rows)
    top_share_non_null = F.try_divide(n_top, n_non_null)
    is_constant = n_distinct <= 1
    is_semi_constant = (n_rows > 0) & (top_share >= semi_constant_share)
    is_imbalanced = n_distinct.between(1, imbalanced_max_distinct) & (
        top_share_non_null > imbalanced_share
    )
    return profile_values(df, columns, by).select(
        *by,
        "column_name",
        n_distinct,
        top_share.alias("top_share"),
        top_share_non_null.alias("top_share_filled"),
        is_constant.alias("is_constant"),
        is_semi_constant.alias("is_semi_constant"),
        is_imbalanced.alias("is_lopsided"),
        (
            (is_constant | is_semi_constant | is_imbalanced)
            & ~F.col("column_name").isin(*keep)
        ).alias("dropped"),
    )


def cast_whole_doubles_to_long(df: DataFrame) -> DataFrame:
    """Cast double columns to long if all their values are whole numbers within the 64-bit range."""
    double_cols = find_columns(df, DoubleType)

    def count_lossy_casts(name: str) -> Column:
        value = F.col(name)
        return F.count_if(
            (value != F.rint(value)) | (value < -(2.0**63)) | (value >= 2.0**63)
        )

    counts = (
        collect_aggregates(df, *map(count_lossy_casts, double_cols))
        if double_cols
        else ()
    )
    return df.withColumns(
        {
            name: F.col(name).cast("long")
            for name, count in zip(double_cols, counts)
            if count == 0
        }
    )


def semi_constant_columns(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.99
) -> dict[str, float]:
    """Return the numeric columns where one value, or null, covers at least ``min_share`` of the rows, with its share.

    ``min_share`` must exceed 0.6. Such a value is then always the column's approximate median, so only that
    candidate is counted and no raw values are shuffled.
    """
    values = melt_numeric(df, columns)
    medians = values.groupBy("column_no").agg(
        F.percentile_approx("value", 0.5, 100).alias("middle")
    )
    top_share = F.greatest(
        F.count_if(F.col("value") == F.col("middle")), F.count_if(F.isnull("value"))
    ) / F.count("*")
    shares = (
        values.join(F.broadcast(medians), "column_no")
        .groupBy("column_no")
        .agg(top_share)
        .collect()
    )
    return {
        columns[index]: share for index, share in sorted(shares) if share >= min_share
    }


def find_complete_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the ``columns`` that contain no nulls."""
    n_rows, *non_null_counts = collect_aggregates(
        df, F.count("*"), *map(F.count, columns)
    )
    return [name for name, count in zip(columns, non_null_counts) if count == n_rows]


def verify_no_nulls(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise if any of ``columns`` contains nulls. All-null columns are exempt because they cannot be imputed."""
    n_rows, *non_null_counts = collect_aggregates(
        df, F.count("*"), *map(F.count, columns)
    )
    incomplete_cols = [
        name for name, count in zip(columns, non_null_counts) if 0 < count < n_rows
    ]
    if incomplete_cols:
        raise DataQualityError(f"Nulls are left in: {', '.join(incomplete_cols)}")


def verify_no_violations(df: DataFrame, is_violation: Column, description: str) -> None:
    """Raise if any row matches ``is_violation``."""
    n_violations = df.filter(is_violation).count()
    if n_violations:
        raise DataQualityError(f"Found {n_violations} {description}.")


def verify_unique(df: DataFrame, key: str) -> None:
    """Raise if ``key`` contains duplicate values."""
    verify_no_violations(
        df.groupBy(key).count(), F.col("count") > 1, f"repeated values of {key}"
    )


def verify_same_keys(source: DataFrame, result: DataFrame, key: str) -> None:
    """Raise unless every key has the same row count in ``source`` and ``result``."""
    signed_keys = source.select(key, F.lit(1).alias("_sign")).union(
        result.select(key, F.lit(-1))
    )
    count_diffs = signed_keys.groupBy(key).agg(F.sum("_sign").alias("_sign"))
    verify_no_violations(
        count_diffs,
        F.col("_sign") != 0,
        f"values of {key} that were lost, added or repeated",
    )
