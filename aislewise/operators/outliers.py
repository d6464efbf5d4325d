"""Capping, flagging and filtering outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    run_in_parallel,
    create_local_df,
    materialize,
    collect_aggregates,
)
from aislewise.functions.codes import case_when, to_flag
from aislewise.functions.numeric import clamp, percent
from aislewise.operators.clustering.dbscan import classify_points
from aislewise.operators.clustering.som import MapSettings, train_maps
from aislewise.operators.columns import melt
from aislewise.operators.quantiles import (
    QUARTILES,
    Quartiles,
    column_quartiles,
    exact_quantiles,
)
from aislewise.operators.scaling import fit_scaler
from aislewise.operators.vectors.points import PointSet

SCREENING_MAP = MapSettings(10, 10, sigma=1.0)


class FilterResult(NamedTuple):
    """The rows that passed every step of a filter, and a report with one row per step."""

    survivors: DataFrame
    steps: DataFrame


def cap_at(df: DataFrame, caps: Mapping[str, float]) -> DataFrame:
    """Cap each column in ``caps`` at its fixed upper bound."""
    return df.withColumns(
        {name: clamp(F.col(name), high=float(cap)) for name, cap in caps.items()}
    )


def cap_by_iqr(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = 3.0,
    changed: str | None = None,
) -> DataFrame:
    """Clamp each column to its IQR fences. ``changed`` names an optional column counting capped values per row."""
    fences = _compute_iqr_fences(df, columns, multiplier)
    capped = {name: clamp(F.col(name), *bounds) for name, bounds in fences.items()}
    if changed:
        capped[changed] = sum(
            (to_flag(~F.col(name).between(*bounds)) for name, bounds in fences.items()),
            F.lit(0),
        )
    return df.withColumns(capped)


def is_iqr_outlier(df: DataFrame, columns: Sequence[str], multiplier: float) -> Column:
    """Return a non-null flag for rows with any value strictly outside its column's IQR fences."""
    conditions = (
        ~F.col(name).between(*bounds)
        for name, bounds in _compute_iqr_fences(df, columns, multiplier).items()
    )
    return F.coalesce(reduce(or_, conditions, F.lit(False)), F.lit(False))


def filter_by_iqr_sequentially(
    df: DataFrame, columns: Sequence[str], multipliers: Sequence[float]
) -> list[FilterResult]:
    """For each column in turn, keep the rows strictly inside the IQR fences computed from the remaining rows.

    Runs one filter per multiplier, sharing scans between them. Rows with a null in ``columns`` are dropped. No
    intermediate table is written: each step adds a range predicate to the scan.
    """
    filters = [_FilterState(multiplier) for multiplier in multipliers]
    for name in columns:
        remaining_values = F.array(
            *[F.when(state.passes, F.col(name)) for state in filters]
        )
        values = df.select(F.posexplode(remaining_values).alias("filter_no", "value"))
        rows = exact_quantiles(values, ["filter_no"], QUARTILES, bits=14).collect()
        quartiles_by_filter = {
            index: Quartiles(*quartiles) for index, *quartiles in rows
        }
        for index, state in enumerate(filters):
            state.add_step(name, quartiles_by_filter.get(index))
    return run_in_parallel(
        df.sparkSession, [partial(state.apply, df) for state in filters]
    )


class _FilterState:
    """The accumulated steps of a sequential IQR filter, with their combined predicate in ``passes``."""

    def __init__(self, multiplier: float) -> None:
        self.passes = F.lit(True)
        self._multiple = multiplier
        self._steps = []
        self._tests = []

    def add_step(self, name: str, quartiles: Quartiles | None) -> None:
        low, high = quartiles.fences(self._multiple) if quartiles else (0.0, 0.0)
        self._steps.append(
            (name, quartiles.q1, quartiles.q3) if quartiles else (name, None, None)
        )
        self._tests.append((F.col(name) > low) & (F.col(name) < high))
        self.passes &= self._tests[-1]

    def apply(self, df: DataFrame) -> FilterResult:
        first_failure = case_when(
            (to_flag(check) == 0, step_no)
            for step_no, check in enumerate(self._tests, start=1)
        )
        dropped_by_step = dict(df.groupBy(first_failure).count().collect())
        total = remaining = sum(dropped_by_step.values())
        rows = []
        for step_no, step in enumerate(self._steps, start=1):
            remaining -= dropped_by_step.get(step_no, 0)
            rows.append((step_no, *step, remaining))
        schema = "step_no int, column_name string, q1 double, q3 double, rows_left long"
        percent_left = F.bround(percent(F.col("rows_left"), F.lit(total)), 2)
        steps = create_local_df(df.sparkSession, rows, schema).withColumn(
            "percent_left", percent_left
        )
        return FilterResult(df.filter(self.passes), steps)


def flag_consensus_outliers(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    seed: int,
    iqr_multiplier: float = 1.75,
    radius: float = 0.75,
    som_quantile: float = 0.9,
) -> DataFrame:
    """Run three outlier detectors and set ``is_outlier`` on the rows flagged by all of them.

    ``iqr_flag``: a value is outside its column's IQR fences. ``density_flag``: the standardized row is DBSCAN noise,
    with minPts set to ``len(columns) + 1``. ``map_flag``: ``map_error``, the self-organizing map's quantization
    error, exceeds the ``som_quantile`` quantile of all errors. Rows with a null get only the IQR check.
    """
    complete_rows = df.select(key, *columns).dropna()
    standardized = fit_scaler(complete_rows, columns, "standard").apply(complete_rows)

    def flag_by_iqr() -> DataFrame:
        return df.select(
            key, is_iqr_outlier(df, columns, iqr_multiplier).alias("iqr_flag")
        )

    def flag_by_dbscan() -> DataFrame:
        classified = classify_points(
            standardized, key, columns, radius, len(columns) + 1
        )
        return classified.select(
            key, (F.col("point_kind") == "noise").alias("density_flag")
        )

    def flag_by_som() -> DataFrame:
        with PointSet.of(standardized, key, columns) as points:
            (som,) = train_maps(points, [SCREENING_MAP], epochs=12, seed=seed)
        errors = materialize(
            som.place(standardized).select(key, F.col("distance").alias("map_error"))
        )
        threshold_df = exact_quantiles(
            melt(errors, [], ["map_error"]), ["column_name"], {"limit": som_quantile}
        )
        return errors.withColumn(
            "map_flag",
            F.col("map_error") > collect_aggregates(threshold_df, F.max("limit"))[0],
        )

    iqr_flags, dbscan_flags, som_flags = run_in_parallel(
        df.sparkSession, [flag_by_iqr, flag_by_dbscan, flag_by_som]
    )
    flags = (
        iqr_flags.join(dbscan_flags, key, "left")
        .join(som_flags, key, "left")
        .fillna(False)
    )
    return flags.withColumn(
        "is_outlier", F.col("iqr_flag") & F.col("density_flag") & F.col("map_flag")
    )


def _compute_iqr_fences(
    df: DataFrame, columns: Sequence[str], multiplier: float
) -> dict[str, tuple[float, float]]:
    return {
        name: quartiles.fences(multiplier)
        for name, quartiles in column_quartiles(df, columns).items()
    }
