"""Column selection and reshaping between wide and long formats."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from aislewise.functions.numeric import as_vector

MAX_COLUMNS = 65_536


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]) -> None:
        super().__init__(f"{table} lacks the columns: {', '.join(columns)}")
        self.columns = list(columns)


def require_columns(
    df: DataFrame, columns: Iterable[str], table: str = "The table"
) -> None:
    """Raise :class:`MissingColumnsError` if any of ``columns`` are missing from ``df``, listing all that are."""
    existing = set(df.columns)
    missing = [name for name in columns if name not in existing]
    if missing:
        raise MissingColumnsError(table, missing)


def find_columns(
    df: DataFrame,
    data_type: type[DataType] = DataType,
    prefix: str = "",
    suffix: str = "",
    substring: str = "",
    exclude: Sequence[str] = (),
) -> list[str]:
    """Return the names of the columns that match all the given filters, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and field.name.startswith(prefix)
        and field.name.endswith(suffix)
        and substring in field.name
        and field.name not in exclude
    ]


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
) -> DataFrame:
    """Unpivot ``columns`` into one row per input row and column, keeping null values."""
    return df.unpivot(list(id_columns), list(columns), name, value)


def melt_numeric(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`melt` for numeric columns, with a 0-based ``column_no``, which is faster to group by than a name."""
    return df.select(
        *id_columns, F.posexplode(as_vector(columns)).alias("column_no", "value")
    )


def stack(
    df: DataFrame,
    id_columns: Sequence[str],
    rows: Mapping[str, Mapping[str, Column]],
    name: str = "column_name",
) -> DataFrame:
    """Like :func:`melt`, but with multiple value columns: ``rows`` maps each label to its named expressions."""
    structs = [
        F.struct(
            F.lit(label).alias(name),
            *[column.alias(field) for field, column in values.items()],
        )
        for label, values in rows.items()
    ]
    return df.select(*id_columns, F.inline(F.array(*structs)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
