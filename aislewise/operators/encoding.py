"""Category indexing and one-hot encoding, with categories inferred from the data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from aislewise.execution import create_local_df, materialize
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import with_position


def build_category_index(df: DataFrame, column: str, index_column: str) -> DataFrame:
    """Materialize a lookup from each distinct non-null value of ``column`` to its 0-based index in sorted order."""
    categories_df = with_position(
        df.select(F.col(column).alias("value")).dropna().distinct(), ["value"]
    )
    return materialize(
        categories_df.select("value", (F.col("position") - 1).cast("int")).toDF(
            column, index_column
        )
    )


def with_category_index(
    df: DataFrame, column: str, categories: Sequence, index_column: str
) -> DataFrame:
    """Add the 0-based index of each row's ``column`` value in ``categories``, or null if it is not listed."""
    schema = StructType([df.schema[column], StructField(index_column, IntegerType())])
    lookup_df = create_local_df(
        df.sparkSession, [(value, i) for i, value in enumerate(categories)], schema
    )
    estimated_bytes = sum(24 + len(str(value).encode()) for value in categories)
    return join_lookup(
        df, lookup_df, [column], "left", lookup_bytes=estimated_bytes
    ).select(*df.columns, index_column)


def one_hot(
    df: DataFrame, column: str, index_column: str, output_column: str
) -> DataFrame:
    """Add each row's index among the sorted distinct values of ``column``, and its one-hot encoding as a 0/1 array."""
    lookup_df = build_category_index(df, column, index_column)
    encoded = F.transform(
        F.array_repeat(F.lit(0), lookup_df.count()),
        lambda _, i: i.eqNullSafe(F.col(index_column)).cast("int"),
    )
    return join_lookup(df, lookup_df, [column], "left").select(
        *df.columns, index_column, encoded.alias(output_column)
    )
