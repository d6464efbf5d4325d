"""Assign each customer in a stream to the segment with the nearest centroid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.centroids import Centroids
from aislewise.operators.columns import require_columns
from aislewise.operators.joins import join_lookup
from aislewise.streaming.batches import (
    BatchTable,
    deduplicate_by_keys,
    start_foreach_batch,
)

_SCORE_SCHEMA = (
    StructType()
    .add("customer_id", "long")
    .add("status", "string")
    .add("segment", "string")
    .add("distance", "double")
    .add("recommended_action", "string")
)


class SegmentScoring:
    """Maintains the ``scores`` table under ``folder``: one row per customer, scored against fixed centroids."""

    def __init__(
        self,
        centroids: Centroids,
        catalog: DataFrame,
        folder: str,
        compact_every: int = 100,
    ) -> None:
        self._centroids = centroids
        self._actions = catalog.select("segment", "recommended_action")
        self._folder = folder
        self._compact_every = compact_every
        self.scores = BatchTable(
            catalog.sparkSession, f"{folder}/scores", _SCORE_SCHEMA
        )

    def start(
        self, customers: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start scoring a stream of feature rows, deduplicated so that each customer is scored only once."""
        columns = ["customer_id", *self._centroids.features]
        require_columns(customers, columns, "The stream")
        new_customers = deduplicate_by_keys(customers.select(*columns), ["customer_id"])
        return start_foreach_batch(new_customers, self._score, self._folder, interval)

    def _score(self, customers: DataFrame, batch_id: int) -> None:
        assigned = self._centroids.assign(customers, "segment").select(
            "customer_id", "segment", "distance"
        )
        status = F.when(F.col("segment").isNull(), "incomplete").otherwise("scored")
        self.scores.record(
            batch_id,
            join_lookup(assigned, self._actions, ["segment"], "left").withColumn(
                "status", status
            ),
        )
        self.scores.compact(batch_id, self._compact_every)
