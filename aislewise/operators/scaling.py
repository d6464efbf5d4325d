"""Standard, robust and min-max scaling.

MLlib's scalers use the sample standard deviation, approximate the quartiles and cannot skip nulls. These scalers
store two exact parameters per column and apply them as plain column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.execution import collect_bounded, run_in_parallel, create_local_df
from aislewise.operators.columns import MAX_COLUMNS, melt
from aislewise.operators.profile import column_moments
from aislewise.operators.quantiles import column_quartiles

METHODS = ("standard", "minmax", "robust")
PARAMETER_SCHEMA = (
    StructType()
    .add("feature", "string")
    .add("centre", "double")
    .add("spread", "double")
)
IDENTITY_SCALING = (0.0, 1.0)


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding each column's ``(centre, spread)``. Nulls are preserved."""

    parameters: Mapping[str, tuple[float, float]]

    @classmethod
    def from_table(cls, table: DataFrame) -> Scaler:
        """Restore a scaler from the output of :meth:`to_table`."""
        rows = collect_bounded(table, MAX_COLUMNS, "scaled columns")
        return cls({row.feature: (row.centre, row.spread) for row in rows})

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the parameters as a DataFrame with one row per column, for storing or joining."""
        return create_local_df(
            spark,
            [(name, *params) for name, params in self.parameters.items()],
            PARAMETER_SCHEMA,
        )

    def passing(self, columns: Sequence[str]) -> Scaler:
        """Return a copy of this scaler that passes ``columns``, such as 0/1 flags, through unscaled."""
        return Scaler({**self.parameters, **dict.fromkeys(columns, IDENTITY_SCALING)})

    def scaled(self, column: str) -> Column:
        """Return the scaling expression for one column."""
        centre, spread = self.parameters[column]
        return (F.col(column) - centre) / spread

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled value."""
        return df.withColumns({name: self.scaled(name) for name in self.parameters})

    def invert(self, df: DataFrame) -> DataFrame:
        """Inverse-transform scaled columns to their original units."""
        return df.withColumns(
            {
                name: F.col(name) * spread + centre
                for name, (centre, spread) in self.parameters.items()
            }
        )

    def apply_long(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Unpivot the fitted columns into ``feature``, ``value``, ``centre``, ``spread`` and ``scaled_value``."""
        values = melt(df, id_cols, list(self.parameters), "feature")
        with_params = values.join(
            F.broadcast(self.to_table(df.sparkSession)), "feature"
        )
        return with_params.withColumn(
            "scaled_value", (F.col("value") - F.col("centre")) / F.col("spread")
        )


def fit_scaler(df: DataFrame, columns: Sequence[str], method: str) -> Scaler:
    """Fit a scaler using one of :data:`METHODS`."""
    return fit_scalers(df, columns, [method])[method]


def fit_scalers(
    df: DataFrame, columns: Sequence[str], methods: Sequence[str] = METHODS
) -> dict[str, Scaler]:
    """Fit one scaler per method on the non-null values of each column, sharing scans between them.

    ``standard`` uses the mean and population standard deviation, ``minmax`` the minimum and range, ``robust`` the
    median and interquartile range. A spread of 0 is replaced with 1, and all-null columns are left unchanged.
    """
    unknown = set(methods) - set(METHODS)
    if unknown:
        raise ValueError(f"Unknown scaling {sorted(unknown)}; choose from {METHODS}.")
    scans = [
        lambda: column_moments(df, columns) if set(methods) - {"robust"} else {},
        lambda: column_quartiles(df, columns) if "robust" in methods else {},
    ]
    moments, quartiles = run_in_parallel(df.sparkSession, scans)
    params = {
        "standard": {
            name: (stats.mean, stats.deviation or 1.0)
            for name, stats in moments.items()
        },
        "minmax": {
            name: (stats.low, stats.high - stats.low or 1.0)
            for name, stats in moments.items()
        },
        "robust": {
            name: (stats.median, stats.q3 - stats.q1 or 1.0)
            for name, stats in quartiles.items()
        },
    }
    return {
        method: Scaler(
            {name: params[method].get(name, IDENTITY_SCALING) for name in columns}
        )
        for method in methods
    }
