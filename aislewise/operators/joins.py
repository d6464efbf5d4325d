"""Skew-aware joins between a large DataFrame and a lookup table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    can_broadcast,
    materialize,
    measure_size_in_bytes,
    collect_aggregates,
)

JoinType = Literal["inner", "left", "left_semi", "left_anti"]

# Fraction of rows sampled to detect skewed keys. It only affects partition balance, never the result.
_KEY_SAMPLE_FRACTION = 0.01


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    null_safe: bool = False,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``lookup`` without sending all rows of a skewed key to one task.

    Unless ``lookup_bytes`` is given, the lookup's size is measured first, so it should be stored or
    materialized. A small lookup is broadcast. Otherwise each skewed key is salted in proportion to its
    share of the rows, and its lookup rows are replicated for every salt value.
    """
    if lookup_bytes is None:
        lookup_bytes = measure_size_in_bytes(lookup)
    if can_broadcast(rows.sparkSession, lookup_bytes):
        return join_on(rows, F.broadcast(lookup), keys, how, null_safe)

    skewed_keys_df = F.broadcast(_find_skewed_keys(rows, keys))
    num_salts = F.coalesce("_lanes", F.lit(1))
    # Salt by input partition ID: it spreads identical rows and, unlike a random salt, is stable across task retries.
    salt = F.spark_partition_id() % num_salts
    salted_df = (
        join_on(rows, skewed_keys_df, keys, "left", null_safe=True)
        .withColumn("_lane", salt)
        .drop("_lanes")
    )
    replicated_df = join_on(lookup, skewed_keys_df, keys, "left", null_safe=True)
    replicated_df = replicated_df.withColumn(
        "_lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("_lanes")
    return join_on(salted_df, replicated_df, [*keys, "_lane"], how, null_safe).drop(
        "_lane"
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join on ``keys``, keeping one copy of each key column. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(keys), how)
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys estimated to exceed an average shuffle partition. There are fewer such keys than partitions."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialize(
        rows.select(*keys).sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    )
    sample_size = collect_aggregates(counts_df, F.sum("count"))[0] or 1
    return counts_df.select(
        *keys, F.ceil(F.col("count") * num_partitions / sample_size).alias("_lanes")
    ).filter("_lanes > 1")
