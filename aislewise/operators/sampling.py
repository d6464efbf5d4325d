"""Deterministic sampling and previews.

Rows are sampled by a hash of their key and the seed, so a sample does not depend on row order or file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.ranking import top_per_group, top_rows


def sample_rows(df: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """Sample exactly ``n`` rows uniformly without replacement, or return all rows if there are fewer."""
    return df.orderBy(*_random_sort_keys(key, seed)).limit(n)


def sample_per_group(
    df: DataFrame, by: Sequence[str], key: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows from each group, as in :func:`sample_rows`."""
    return top_per_group(df, by, _random_sort_keys(key, seed), n, "_draw").drop("_draw")


def head_and_tail(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the first and last ``n`` rows by key, labelled by ``side`` and numbered by ascending key in ``place``."""
    head = top_rows(df, [key], n, "place")
    tail = top_rows(df.orderBy(F.desc(key)).limit(n), [key], n, "place")
    preview = head.withColumn("side", F.lit("head")).union(
        tail.withColumn("side", F.lit("tail"))
    )
    return preview.select("side", "place", *df.columns)


def _random_sort_keys(key: str, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed), key), F.col(key)]
