"""Median and k-nearest-neighbour (KNN) imputation of missing values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import create_local_df
from aislewise.operators.columns import melt_numeric
from aislewise.operators.neighbours.nearest import Tolerance, find_nearest_donors
from aislewise.operators.profile import column_moments
from aislewise.operators.quantiles import column_quartiles
from aislewise.operators.scaling import Scaler


def fill_with_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with the column's exact median. All-null columns stay null."""
    medians = {
        name: quartiles.median
        for name, quartiles in column_quartiles(df, columns).items()
    }
    return df.withColumns(
        {name: F.coalesce(name, F.lit(median)) for name, median in medians.items()}
    )


def impute_from_neighbours(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    donors: int = 5,
    scaler: Scaler | None = None,
    weigh_by_distance: bool = False,
    tolerance: Tolerance | None = None,
) -> DataFrame:
    """Return one row per missing value with its ``key``, ``column_name``, sorted ``donor_ids`` and ``imputed_value``.

    Distances are scaled by ``scaler``, if given, while values stay in their original units. The imputed value is the
    mean of the nearest donors' values, optionally weighted by inverse distance, in which case donors at distance 0
    get all the weight. If there are no donors, the column mean is used. Imputed values are never used as input.
    """
    scales = [scaler.parameters[name][1] for name in columns] if scaler else None
    value = F.col("donor_value")
    distance = F.col("distance")
    estimate = F.avg(value)
    if weigh_by_distance:
        weight = F.try_divide(F.lit(1.0), distance)
        estimate = F.coalesce(
            F.avg(F.when(distance == 0, value)), F.sum(weight * value) / F.sum(weight)
        )
    donors_df = find_nearest_donors(df, key, columns, donors, scales, tolerance)
    estimates_df = donors_df.groupBy(key, "column_no").agg(
        F.sort_array(F.collect_list("donor_id")).alias("donor_ids"),
        F.least(F.greatest(estimate, F.min(value)), F.max(value)).alias("_estimate"),
    )

    values_df = melt_numeric(df, columns, [key])
    means_df = values_df.groupBy("column_no").agg(F.avg("value").alias("_mean"))
    missing_df = values_df.filter(F.col("value").isNull()).join(
        F.broadcast(means_df), "column_no"
    )
    return missing_df.join(estimates_df, [key, "column_no"], "left").select(
        key,
        F.lit(list(columns))[F.col("column_no")].alias("column_name"),
        F.coalesce("donor_ids", F.array().cast("array<long>")).alias("donor_ids"),
        F.coalesce("_estimate", "_mean").alias("imputed_value"),
    )


def apply_imputed_values(
    df: DataFrame, key: str, columns: Sequence[str], imputations_df: DataFrame
) -> DataFrame:
    """Fill nulls in ``df`` with the output of :func:`impute_from_neighbours`, leaving non-null values unchanged."""
    map_expr = F.map_from_entries(
        F.collect_list(F.struct("column_name", "imputed_value"))
    )
    joined_df = df.join(
        imputations_df.groupBy(key).agg(map_expr.alias("_patch")), key, "left"
    )
    fill_values = F.col("_patch")
    return joined_df.withColumns(
        {name: F.coalesce(name, fill_values[name]) for name in columns}
    ).select(*df.columns)


def imputation_issues(
    original_df: DataFrame,
    filled_df: DataFrame,
    columns: Sequence[str],
    signed: Sequence[str] = (),
    max_growth: float = 1.5,
) -> DataFrame:
    """Validate imputed columns and return one row per ``issue``. The result is empty if all checks pass.

    A column is flagged if its minimum is negative and it is not listed in ``signed``, or if its maximum increased to
    more than ``max_growth`` times the original maximum.
    """
    original_stats = column_moments(original_df, columns)
    issues = []
    for name, filled_stats in column_moments(filled_df, columns).items():
        if filled_stats.low < 0 and name not in signed:
            issues.append(
                (name, "negative_minimum", original_stats[name].low, filled_stats.low)
            )
        if filled_stats.high > max(
            original_stats[name].high, max_growth * original_stats[name].high
        ):
            issues.append(
                (name, "maximum_grew", original_stats[name].high, filled_stats.high)
            )
    schema = (
        "column_name string, issue string, original_value double, filled_value double"
    )
    return create_local_df(original_df.sparkSession, sorted(issues), schema)
