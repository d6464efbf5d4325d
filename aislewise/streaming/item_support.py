"""Incrementally compute monthly item support per segment from a stream of baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from aislewise.execution import materialize
from aislewise.functions.baskets import quoted_items
from aislewise.functions.dates import utc_date
from aislewise.operators.baskets.items import item_counts, compute_item_support
from aislewise.operators.joins import join_lookup
from aislewise.streaming.batches import (
    BatchTable,
    start_foreach_batch,
    deduplicate_by_row_hash,
)

_GROUP_KEYS = ("month_start", "segment")
_COUNT_SCHEMA = (
    StructType()
    .add("month_start", "date")
    .add("segment", "string")
    .add("item", "string")
    .add("baskets", "long")
)


class MonthlyItemSupport:
    """Maintains basket ``counts`` per UTC month, segment and item under ``folder``. Exact duplicates count once."""

    def __init__(
        self, segments: DataFrame, folder: str, compact_every: int = 20
    ) -> None:
        self._segments = segments.select("customer_id", "segment").dropna()
        self._folder = folder
        self._compact_every = compact_every
        self.counts = BatchTable(
            segments.sparkSession,
            f"{folder}/item_counts",
            _COUNT_SCHEMA,
            _sum_basket_counts,
        )

    def start(self, baskets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start updating the counts from a stream of raw baskets."""
        return start_foreach_batch(
            deduplicate_by_row_hash(baskets), self._count, self._folder, interval
        )

    def support(self) -> DataFrame:
        """Return ``baskets``, ``total_baskets`` and ``support`` for each purchased item by month and segment."""
        return compute_item_support(materialize(self.counts.read()), _GROUP_KEYS)

    def _count(self, baskets: DataFrame, batch_id: int) -> None:
        segmented_baskets = join_lookup(
            baskets, self._segments, ["customer_id"]
        ).select(
            F.trunc(utc_date(F.col("purchased_at")), "month").alias("month_start"),
            "segment",
            quoted_items(F.col("list_of_goods")).alias("items"),
        )
        self.counts.record(batch_id, item_counts(segmented_baskets, _GROUP_KEYS))
        self.counts.compact(batch_id, self._compact_every)


def _sum_basket_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_GROUP_KEYS, "item").agg(F.sum("baskets").alias("baskets"))
