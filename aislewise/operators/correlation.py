"""Pearson, Spearman and Kendall correlations between the columns of a DataFrame.

Results are in long format with one row per pair, where ``column_a`` precedes ``column_b`` in the given order.
Nulls are handled by pairwise deletion: each pair uses all rows in which both of its values are non-null.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from aislewise.execution import (
    ArrowBatches,
    create_local_df,
    map_in_arrow_buffered,
    materialize,
    collect_aggregates,
    compute_task_count,
)
from aislewise.functions.numeric import as_vector, clamp, exact_product
from aislewise.operators.columns import melt, melt_numeric
from aislewise.operators.inversions import count_discordant_pairs
from aislewise.operators.joins import join_lookup
from aislewise.operators.moments import SUM_FIELDS, compute_pair_moments
from aislewise.operators.ranking import with_position

MIN_RANKS_PER_TASK = 50_000
MOST_RANKS_PER_TASK = 2_000_000


def pearson(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Compute ``pair_count`` and the Pearson ``correlation`` (null for fewer than two rows or a constant column)."""
    n, x, y, xx, yy, xy = map(F.col, SUM_FIELDS)
    sum_sq_dev_x = xx - x * x / n
    sum_sq_dev_y = yy - y * y / n
    coefficient = F.try_divide(
        xy - x * y / n, F.sqrt(sum_sq_dev_x) * F.sqrt(sum_sq_dev_y)
    )
    correlation = F.when(
        (sum_sq_dev_x > 0) & (sum_sq_dev_y > 0), clamp(coefficient, -1.0, 1.0)
    ).alias("correlation")
    stats_df = compute_pair_moments(df, columns, by).select(
        *by, "pair", n.cast("long").alias("pair_count"), correlation
    )
    return _with_column_names(stats_df, columns, by)


def filter_correlated_pairs(
    correlations_df: DataFrame, threshold: float, inclusive: bool = True
) -> DataFrame:
    """Keep pairs with an absolute correlation above ``threshold`` (or equal, if ``inclusive``); add ``direction``."""
    abs_correlation = F.abs("correlation")
    direction = F.when(F.col("correlation") > 0, "positive").otherwise("negative")
    filtered_df = correlations_df.filter(
        abs_correlation >= threshold if inclusive else abs_correlation > threshold
    )
    return filtered_df.withColumn("direction", direction)


def spearman(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and the Spearman rank ``correlation``, assigning tied values their mean rank.

    Without nulls, each column is ranked once. With nulls, the valid rows differ by pair, so each pair is ranked
    separately.
    """
    row_count, *non_null_counts = collect_aggregates(
        df, F.count("*"), *map(F.count, columns)
    )
    if all(count == row_count for count in non_null_counts):
        values_df = melt_numeric(df, columns, [key]).toDF(key, "_series", "_value")
        rank_exprs = [
            F.max(F.when(F.col("_series") == i, F.col("_rank")))
            for i in range(len(columns))
        ]
        ranked_df = _compute_mean_ranks(values_df, key, sum(non_null_counts))
        return pearson(
            ranked_df.groupBy(key).agg(*rank_exprs).toDF(key, *columns), columns
        )

    exploded_df = _explode_column_pairs(df, columns, [key]).select(
        key, "pair", F.posexplode(F.array("x", "y"))
    )
    values_df = exploded_df.select(
        key,
        (F.col("pair") * 2 + F.col("pos")).alias("_series"),
        F.col("col").alias("_value"),
    )
    rank_exprs = [
        F.max(F.when(F.col("_series") % 2 == i, F.col("_rank"))).alias(name)
        for i, name in enumerate("xy")
    ]
    ranked_df = _compute_mean_ranks(
        values_df, key, sum(non_null_counts) * (len(columns) - 1)
    )
    paired_df = ranked_df.groupBy(key, F.shiftright("_series", 1).alias("pair")).agg(
        *rank_exprs
    )
    return _with_column_names(_compute_pearson(paired_df), columns)


def kendall(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``pair_count``, the ``concordant`` and ``discordant`` row pair counts, and the tie-adjusted ``tau_b``.

    Row pairs are counted without being enumerated: rows are aggregated into a contingency table, ties are derived
    from its marginal totals, and only the discordant count requires a sort.
    """
    cells_df = materialize(
        _explode_column_pairs(df, columns)
        .groupBy("pair", "x", "y")
        .agg(F.count("*").alias("weight"))
    )
    marginals_df = melt(cells_df, ["pair", "weight"], ["x", "y"], "side")
    marginals_df = marginals_df.groupBy("pair", "side", "value").agg(
        _count_row_pairs(F.sum("weight")).alias("tied")
    )
    ties_df = marginals_df.groupBy("pair").agg(
        *[
            F.sum(F.when(F.col("side") == side, F.col("tied"))).alias(f"tied_{side}")
            for side in "xy"
        ]
    )
    totals_df = cells_df.groupBy("pair").agg(
        F.sum("weight").alias("pair_count"),
        F.sum(_count_row_pairs(F.col("weight"))).alias("tied_both"),
    )
    total_pairs = _count_row_pairs(F.col("pair_count"))
    discordant = F.col("discordant")
    untied_x = total_pairs - F.col("tied_x")
    untied_y = total_pairs - F.col("tied_y")
    concordant = untied_x - F.col("tied_y") + F.col("tied_both") - discordant
    tau = F.try_divide(
        concordant - discordant, F.sqrt(untied_x.cast("double") * untied_y)
    )
    counts_df = totals_df.join(ties_df, "pair").join(
        count_discordant_pairs(cells_df), "pair"
    )
    stats_df = counts_df.select(
        "pair",
        "pair_count",
        concordant.alias("concordant"),
        discordant,
        tau.alias("tau_b"),
    )
    return _with_column_names(stats_df, columns).fillna(0, ["concordant", "discordant"])


def _explode_column_pairs(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each row into one ``(pair, x, y)`` row per column pair in which both values are non-null."""
    vectors_df = df.select(*keep, as_vector(columns).alias("_values"))
    exploded_df = vectors_df.select(
        "*", F.posexplode("_values").alias("_a", "x")
    ).filter(F.col("x").isNotNull())
    pairs_df = exploded_df.select("*", F.posexplode("_values").alias("_b", "y"))
    pairs_df = pairs_df.filter((F.col("_a") < F.col("_b")) & F.col("y").isNotNull())
    return pairs_df.select(
        *keep, (F.col("_a") * len(columns) + F.col("_b")).alias("pair"), "x", "y"
    )


def _compute_pearson(pairs_df: DataFrame) -> DataFrame:
    # Comparing min and max detects a constant column exactly; rounding can leave its stddev slightly above zero.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    coefficient = F.try_divide(
        F.covar_pop("x", "y"), F.stddev_pop("x") * F.stddev_pop("y")
    )
    return pairs_df.groupBy("pair").agg(
        F.count("*").alias("pair_count"),
        F.when(both_vary, clamp(coefficient, -1.0, 1.0)).alias("correlation"),
    )


def _with_column_names(
    stats_df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Replace pair IDs with column names. Ungrouped results also include pairs with no valid rows."""
    pairs = [
        (a * len(columns) + b, columns[a], columns[b])
        for a, b in combinations(range(len(columns)), 2)
    ]
    names_df = create_local_df(
        stats_df.sparkSession, pairs, "pair int, column_a string, column_b string"
    )
    joined_df = (
        stats_df.join(F.broadcast(names_df), "pair")
        if by
        else names_df.join(F.broadcast(stats_df), "pair", "left")
    )
    return joined_df.select(
        *by, "column_a", "column_b", *stats_df.drop(*by, "pair").columns
    ).fillna({"pair_count": 0})


def _compute_mean_ranks(values: DataFrame, key: str, count: int) -> DataFrame:
    """Return the ``key``, ``_series`` and mean ``_rank`` of each value.

    Ranks include a constant offset per series, which does not affect correlations. The ``count`` of values sets the
    number of tasks for both the sort and the final repartition by ``key``. Tied values are adjacent after sorting,
    so only the first and last run of each batch need to be merged across batches.
    """
    num_tasks = compute_task_count(
        values.sparkSession, count, MIN_RANKS_PER_TASK, MOST_RANKS_PER_TASK
    )
    sort_keys = ["_series", "_value"]
    sorted_df = with_position(values, sort_keys, tasks=num_tasks)

    def extract_boundary_runs(batches: ArrowBatches) -> ArrowBatches:
        for batch in batches:
            starts, ends = _find_tie_runs(batch)
            yield batch.take([starts[0], ends[0], starts[-1], ends[-1]])

    def rank_batches(batches: ArrowBatches) -> ArrowBatches:
        for batch in batches:
            (starts, ends), positions = (
                _find_tie_runs(batch),
                batch["position"].to_numpy(),
            )
            ranks = np.repeat(
                (positions[starts] + positions[ends]) / 2, ends - starts + 1
            )
            yield batch.drop_columns("position").append_column("_rank", pa.array(ranks))

    boundaries_df = map_in_arrow_buffered(
        sorted_df.drop(key), extract_boundary_runs, sorted_df.drop(key).schema
    )
    boundary_ranks_df = materialize(
        boundaries_df.groupBy(*sort_keys).agg(
            ((F.min("position") + F.max("position")) / 2).alias("_outer")
        )
    )
    ranked_df = map_in_arrow_buffered(
        sorted_df,
        rank_batches,
        StructType([*values.schema, StructField("_rank", DoubleType())]),
    )
    ranked_df = join_lookup(ranked_df, boundary_ranks_df, sort_keys, "left")
    return ranked_df.select(
        key, "_series", F.coalesce("_outer", "_rank").alias("_rank")
    ).repartition(num_tasks, key)


def _find_tie_runs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of tied values in a sorted batch. As in Spark, NaN equals NaN."""
    series = batch["_series"].to_numpy()
    values = batch["_value"].to_numpy()
    boundaries = np.flatnonzero(
        (series[1:] != series[:-1])
        | (values[1:] != values[:-1]) & ~np.isnan(values[:-1])
    )
    return np.append(0, boundaries + 1), np.append(boundaries, len(batch) - 1)


def _count_row_pairs(rows: Column) -> Column:
    return F.call_function("div", exact_product(rows, rows - 1), F.lit(2))
