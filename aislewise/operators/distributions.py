"""Distribution statistics for histograms, density curves, scatter plots and box plots.

Results are computed from all rows, without sampling, and stay small regardless of the input size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import create_local_df, materialize
from aislewise.operators.columns import melt
from aislewise.operators.joins import join_lookup, join_on
from aislewise.operators.profile import column_moments
from aislewise.operators.quantiles import QUARTILES, exact_quantiles

# Beyond this many bandwidths a Gaussian kernel is smaller than the rounding error of its peak.
_KERNEL_CUTOFF = 9


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count the ``rows`` in each of ``bins`` equal-width bins per column, including empty bins.

    The last bin includes its upper edge. A constant column gets a range of width 1 centred on its value.
    """
    range_rows = [
        (name, *bounds) for name, bounds in _get_histogram_ranges(df, columns).items()
    ]
    ranges_df = create_local_df(
        df.sparkSession, range_rows, "column_name string, _low double, _high double"
    )
    low, high = F.col("_low"), F.col("_high")
    values_df = (
        melt(df, [], columns).dropna().join(F.broadcast(ranges_df), "column_name")
    )
    counts_df = values_df.groupBy(
        "column_name", _bin_index(F.col("value"), low, high, bins).alias("bin_no")
    ).count()

    def get_bin_edge(index: Column) -> Column:
        return F.when(index == bins, high).otherwise(low + (high - low) * index / bins)

    all_bins_df = ranges_df.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(
        F.broadcast(counts_df), ["column_name", "bin_no"], "left"
    ).select(
        "column_name",
        "bin_no",
        get_bin_edge(F.col("bin_no")).alias("bin_low"),
        get_bin_edge(F.col("bin_no") + 1).alias("bin_high"),
        F.coalesce("count", F.lit(0)).alias("rows"),
    )


def joint_histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute a 2D histogram per column pair, with the row count and mean values of each non-empty bin."""
    ranges = _get_histogram_ranges(df, columns)

    def build_axis_columns(name: str, suffix: str) -> list[Column]:
        bin_no = _bin_index(F.col(name), *ranges.get(name, (0.0, 1.0)), bins)
        return [
            F.lit(name).alias(f"column_{suffix}"),
            bin_no.alias(f"bin_{suffix}"),
            F.col(name).alias(suffix),
        ]

    pairs = F.array(
        *[
            F.struct(*build_axis_columns(x, "x"), *build_axis_columns(y, "y"))
            for x, y in combinations(columns, 2)
        ]
    )
    grouped = (
        df.select(F.inline(pairs))
        .dropna(subset=["x", "y"])
        .groupBy("column_x", "column_y", "bin_x", "bin_y")
    )
    return grouped.agg(
        F.count("*").alias("rows"),
        F.avg("x").alias("mean_x"),
        F.avg("y").alias("mean_y"),
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    num_points: int = 200,
    margin: float = 3.0,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` on an evenly spaced grid for each group and non-constant column.

    The ``bandwidth`` follows Scott's rule, and the grid extends ``margin`` bandwidths beyond the minimum and maximum.
    Each row contributes only to the grid points within the kernel cutoff.
    """
    keys = [*by, "column_name"]
    values_df = melt(df, by, columns).dropna(subset="value")
    low = F.min("value")
    high = F.max("value")
    scott_bandwidth = F.stddev_samp("value") * F.pow(F.count("*"), -0.2)
    params_df = values_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"),
        F.when(low < high, scott_bandwidth).alias("bandwidth"),
        (low - margin * scott_bandwidth).alias("_start"),
        ((high - low + 2 * margin * scott_bandwidth) / (num_points - 1)).alias("_step"),
    )
    params_df = materialize(params_df.filter(F.col("bandwidth") > 0))

    value, bandwidth, start, step = map(
        F.col, ("value", "bandwidth", "_start", "_step")
    )
    first_point = F.greatest(
        F.floor((value - _KERNEL_CUTOFF * bandwidth - start) / step), F.lit(0)
    )
    last_point = F.least(
        F.ceil((value + _KERNEL_CUTOFF * bandwidth - start) / step),
        F.lit(num_points - 1),
    )
    grid_value = start + F.col("point_no") * step
    z = (grid_value - value) / bandwidth
    joined_df = join_lookup(values_df, params_df, keys, null_safe=True)
    exploded_df = joined_df.withColumn(
        "point_no", F.explode(F.sequence(first_point, last_point))
    )
    kernel_sums_df = exploded_df.groupBy(*keys, "point_no").agg(
        F.sum(F.exp(-z * z / 2)).alias("_sum")
    )

    grid_df = params_df.withColumn(
        "point_no", F.explode(F.sequence(F.lit(0), F.lit(num_points - 1)))
    )
    density = F.coalesce("_sum", F.lit(0.0)) / (
        F.col("_rows") * bandwidth * math.sqrt(2 * math.pi)
    )
    return join_on(
        grid_df, kernel_sums_df, [*keys, "point_no"], "left", null_safe=True
    ).select(
        *keys,
        "point_no",
        grid_value.alias("value"),
        density.alias("density"),
        bandwidth,
    )


def box_plots(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count (``fliers``) per group and column.

    Outliers lie more than ``iqr_factor`` interquartile ranges below Q1 or above Q3.
    """
    keys = [*by, "column_name"]
    values_df = melt(df, by, columns).dropna(subset="value")
    quartiles_df = materialize(exact_quantiles(values_df, keys, QUARTILES))
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    lower_fence = q1 - iqr_factor * (q3 - q1)
    upper_fence = q3 + iqr_factor * (q3 - q1)
    stats_df = (
        join_lookup(values_df, quartiles_df, keys, null_safe=True)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.count("*").alias("value_count"),
            F.least(F.min(F.when(value >= lower_fence, value)), q1).alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(value <= upper_fence, value)), q3).alias(
                "whisker_high"
            ),
            F.count_if(~value.between(lower_fence, upper_fence)).alias("fliers"),
        )
    )
    return stats_df.select(
        *keys, "value_count", *QUARTILES, "whisker_low", "whisker_high", "fliers"
    )


def _get_histogram_ranges(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    moments = column_moments(df, columns).items()
    return {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (_, _, low, high) in moments
    }


def _bin_index(
    value: Column, low: Column | float, high: Column | float, bins: int
) -> Column:
    return F.least(
        F.floor(F.try_divide(bins * (value - low), F.lit(high - low))), F.lit(bins - 1)
    ).cast("int")
