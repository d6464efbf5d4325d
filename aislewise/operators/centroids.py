"""Nearest-centroid assignment for any number of groups.

Centroids are broadcast when their measured size allows it, which avoids a shuffle. Otherwise the distinct feature
vectors and the centroids are hashed into blocks, and each block pair yields one candidate per vector. Both strategies
give the same result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.execution import (
    can_broadcast,
    create_local_df,
    materialize,
    collect_aggregates,
    size_in_bytes_agg,
)
from aislewise.functions.numeric import as_vector
from aislewise.operators.columns import require_columns
from aislewise.operators.joins import join_lookup
from aislewise.operators.vectors.distances import nearest_centre, nearest_centre_column
from aislewise.operators.vectors.points import vectors_to_matrix

BLOCK_ROWS = 65_536

_CANDIDATES_SCHEMA = pa.schema(
    {"_vector": pa.list_(pa.float64()), "_distance": pa.float64(), "_name": pa.string()}
)


@dataclass(frozen=True)
class Centroids:
    """The materialized ``means`` of ``count`` groups, with a ``local`` copy sorted by name if they can be broadcast."""

    features: tuple[str, ...]
    means: DataFrame
    count: int
    local: pa.Table | None

    @classmethod
    def fit(cls, df: DataFrame, label: str, features: Sequence[str]) -> Centroids:
        """Compute the mean feature vector of each group."""
        require_columns(df, [label, *features])
        groups = df.dropna(subset=label).groupBy(
            F.col(label).cast("string").alias("_name")
        )
        means = materialize(
            groups.agg(
                F.array(*map(F.avg, features)).cast("array<double>").alias("_mean")
            )
        )
        count, size_bytes = collect_aggregates(
            means, F.count("*"), size_in_bytes_agg(means)
        )
        local = (
            means.toArrow().sort_by("_name")
            if can_broadcast(df.sparkSession, size_bytes)
            else None
        )
        return cls(tuple(features), means, count, local)

    def assign(self, df: DataFrame, label: str) -> DataFrame:
        """Add the nearest centroid's name and ``distance``, or nulls if a feature is null. Ties are broken by name."""
        require_columns(df, self.features)
        assigned = (
            self._place_in_blocks(df)
            if self.local is None
            else self._place_directly(df)
        )
        return assigned.select(
            *df.columns,
            F.col("_name").alias(label),
            F.col("_distance").alias("distance"),
        )

    def _place_directly(self, df: DataFrame) -> DataFrame:
        nearest = nearest_centre_column(
            self.features, vectors_to_matrix(self.local["_mean"], len(self.features))
        )
        assigned = df.withColumn("_nearest", nearest).withColumn(
            "_distance", F.col("_nearest.distance")
        )
        names = create_local_df(
            df.sparkSession,
            enumerate(self.local["_name"].to_pylist()),
            "_place int, _name string",
        )
        return assigned.join(
            F.broadcast(names), F.col("_nearest.label") == F.col("_place"), "left"
        )

    def _place_in_blocks(self, df: DataFrame) -> DataFrame:
        num_features = len(self.features)

        def find_candidates(rows: pa.Table, means: pa.Table) -> pa.Table:
            if not (len(rows) and len(means)):
                return _CANDIDATES_SCHEMA.empty_table()
            vectors = rows["_vector"]
            means = means.sort_by("_name")
            nearest_idx, distances = nearest_centre(
                vectors_to_matrix(vectors, num_features),
                vectors_to_matrix(means["_mean"], num_features),
            )
            return pa.table(
                [vectors, distances, means["_name"].take(nearest_idx)],
                schema=_CANDIDATES_SCHEMA,
            )

        rows = df.withColumn("_vector", as_vector(self.features))
        is_finite = F.forall("_vector", lambda value: F.abs(value) < math.inf)
        distinct_vectors = materialize(
            rows.select("_vector").where(is_finite).distinct()
        )
        num_row_blocks, num_mean_blocks = (
            max(1, math.ceil(count / BLOCK_ROWS))
            for count in (distinct_vectors.count(), self.count)
        )
        row_blocks = distinct_vectors.withColumns(
            {
                "_rows": _hash_to_block_id(num_row_blocks, "_vector"),
                "_means": _explode_block_ids(num_mean_blocks),
            }
        )
        mean_blocks = self.means.withColumns(
            {
                "_rows": _explode_block_ids(num_row_blocks),
                "_means": _hash_to_block_id(num_mean_blocks, "_name"),
            }
        )
        cogrouped = row_blocks.groupBy("_rows", "_means").cogroup(
            mean_blocks.groupBy("_rows", "_means")
        )
        candidates = cogrouped.applyInArrow(
            find_candidates, from_arrow_schema(_CANDIDATES_SCHEMA)
        )
        nearest = candidates.groupBy("_vector").agg(
            F.min(F.struct("_distance", "_name")).alias("_best")
        )
        return join_lookup(
            rows, materialize(nearest.select("_vector", "_best.*")), ["_vector"], "left"
        )


def _hash_to_block_id(num_blocks: int, column: str) -> Column:
    return F.pmod(F.xxhash64(column), num_blocks).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
