"""Detection of duplicate keys and duplicate rows. All comparisons are null-safe.

Groups are counted with a partial aggregation and joined back, rather than with a window function, so that a skewed
key with millions of rows never ends up in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import materialize
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import with_group_row_number


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the values of ``keys`` that occur more than once, with their ``row_count`` and any ``aggregates``."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .filter(F.col("row_count") > 1)
    )


class DuplicateKeySplit:
    """Split a DataFrame into rows with duplicate keys and rows with unique keys.

    ``groups`` holds the materialized result of :func:`find_duplicate_keys`.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], *aggregates: Column) -> None:
        self._df, self._keys = df, list(keys)
        self.groups = materialize(find_duplicate_keys(df, keys, *aggregates))

    def members(self) -> DataFrame:
        """Return all rows with a duplicate key, joined to their group's aggregates."""
        return join_lookup(self._df, self.groups, self._keys, null_safe=True)

    def others(self) -> DataFrame:
        """Return the rows with a unique key. All rows of a duplicate key are dropped, as none is known to be correct."""
        return join_lookup(
            self._df,
            self.groups.select(*self._keys),
            self._keys,
            "left_anti",
            null_safe=True,
        )


def find_duplicate_records(
    df: DataFrame, key: str, match_columns: Sequence[str]
) -> DataFrame:
    """Return the records that match another record on ``match_columns`` but have a different unique ``key``.

    Each record gets its group's ``first_key`` and ``group_size``, a 1-based ``occurrence`` in ascending key order,
    and an ``exact_copy`` flag that is true if it equals an earlier record in every non-key column.
    """
    duplicates_df = materialize(
        DuplicateKeySplit(df, match_columns, F.min(key).alias("first_key")).members()
    )
    non_key_columns = [name for name in df.columns if name != key]
    originals_df = (
        duplicates_df.groupBy(*non_key_columns)
        .agg(F.min(key).alias(key))
        .select(key, F.lit(False).alias("exact_copy"))
    )
    numbered_df = with_group_row_number(
        duplicates_df.select(key, "first_key"), ["first_key"], [key], "occurrence"
    )
    flagged_df = numbered_df.join(originals_df, key, "left").fillna(
        {"exact_copy": True}
    )
    return flagged_df.select(key, "first_key", "group_size", "occurrence", "exact_copy")
