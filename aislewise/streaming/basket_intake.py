"""Streaming basket ingestion. An invoice stays accepted only while exactly one row has its ``invoice_id``."""

from __future__ import annotations

from functools import partial
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.streaming import StreamingQuery

from aislewise.execution import (
    run_in_parallel,
    materialize,
    collect_aggregates,
    size_in_bytes_agg,
)
from aislewise.functions.baskets import sorted_distinct_items, quoted_items
from aislewise.functions.dates import utc_date
from aislewise.operators.columns import union_all
from aislewise.operators.duplicates import DuplicateKeySplit
from aislewise.operators.joins import join_lookup
from aislewise.sources.schemas import BASKETS
from aislewise.streaming.batches import BatchTable, start_foreach_batch

_TOTAL_COLUMNS = ("accepted", "rejected", "accepted_items")
_DAILY_SCHEMA = StructType(
    [
        StructField("purchase_day", DateType()),
        *(StructField(name, LongType()) for name in _TOTAL_COLUMNS),
    ]
)
_ACCEPTED_SCHEMA = (
    StructType([*BASKETS.schema])
    .add("items", ArrayType(StringType()))
    .add("change", "integer")
)

# Values of the change column: a row's effect on the accepted basket count.
_ADMITTED, _TURNED_AWAY, _WITHDRAWN = 1, 0, -1

_RANGE_BUCKETS = 16_384
# A gap of fewer invoices than this is too narrow for Parquet to skip a page.
_MIN_RANGE_GAP = 1_000


class BasketIntake:
    """Maintains the ``accepted``, ``quarantine`` and ``daily_totals`` tables under ``folder``."""

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 100
    ) -> None:
        self._folder = folder
        self._compact_every = compact_every
        self.accepted = BatchTable(
            spark, f"{folder}/accepted", _ACCEPTED_SCHEMA, _exclude_retracted
        )
        self.quarantine = BatchTable(spark, f"{folder}/quarantine", BASKETS.schema)
        self.daily_totals = BatchTable(
            spark, f"{folder}/daily_totals", _DAILY_SCHEMA, _sum_by_day
        )

    def start(self, baskets: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start ingesting a stream of raw baskets."""
        return start_foreach_batch(baskets, self.take_in, self._folder, interval)

    def take_in(self, baskets: DataFrame, batch_id: int) -> None:
        """Accept a micro-batch's new invoices and quarantine all rows of duplicated ones, including earlier rows."""
        invoice_ids = baskets.select("invoice_id")
        min_id, max_id, size_bytes = collect_aggregates(
            invoice_ids,
            F.min("invoice_id"),
            F.max("invoice_id"),
            size_in_bytes_agg(invoice_ids),
        )
        range_filter = build_range_filter(
            invoice_ids, "invoice_id", min_id or 0, max_id or 0
        )

        def find_existing_rows(table: BatchTable) -> DataFrame:
            in_range = table.read(before=batch_id).filter(range_filter)
            return join_lookup(
                in_range,
                invoice_ids.distinct(),
                ["invoice_id"],
                "left_semi",
                lookup_bytes=size_bytes,
            )

        prior_accepted = find_existing_rows(self.accepted)
        prior_quarantined = find_existing_rows(self.quarantine)
        all_invoice_ids = union_all(
            df.select("invoice_id")
            for df in (baskets, prior_accepted, prior_quarantined)
        )
        duplicate_keys = DuplicateKeySplit(all_invoice_ids, ["invoice_id"]).groups

        incoming = join_lookup(baskets, duplicate_keys, ["invoice_id"], "left").select(
            *BASKETS.schema.names,
            sorted_distinct_items(quoted_items(F.col("list_of_goods"))).alias("items"),
            F.when(F.col("row_count").isNull(), _ADMITTED)
            .otherwise(_TURNED_AWAY)
            .alias("change"),
        )
        retracted = prior_accepted.join(
            duplicate_keys, "invoice_id", "left_semi"
        ).withColumn("change", F.lit(_WITHDRAWN))
        changes = materialize(incoming.unionByName(retracted))
        change = F.col("change")
        daily_deltas = changes.select(
            utc_date(F.col("purchased_at")).alias("purchase_day"),
            change.alias("accepted"),
            (change != _ADMITTED).cast("int").alias("rejected"),
            (change * F.size("items")).alias("accepted_items"),
        )
        updates = [
            (self.accepted, changes.filter(change != _TURNED_AWAY)),
            (self.quarantine, changes.filter(change != _ADMITTED)),
            (self.daily_totals, _sum_by_day(daily_deltas)),
        ]
        run_in_parallel(
            baskets.sparkSession,
            [partial(table.record, batch_id, df) for table, df in updates],
        )
        for table, _ in updates:
            table.compact(batch_id, self._compact_every)


def build_range_filter(
    df: DataFrame, column: str, min_value: int, max_value: int, ranges: int = 256
) -> Column:
    """Build a predicate of narrow ranges covering all non-null values of ``column``, for Parquet data skipping.

    Invoice IDs mostly increase. Ranges are split at the largest gaps, so a reused old ID gets its own range instead
    of widening another.
    """
    bucket = F.floor(
        (F.col(column) - float(min_value))
        / (max_value - min_value + 1.0)
        * _RANGE_BUCKETS
    )
    buckets = (
        df.dropna(subset=column)
        .groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    if not buckets:
        return F.lit(False)
    _, lows, highs = zip(*sorted(buckets))
    gaps = [
        (low - high, index)
        for index, (high, low) in enumerate(zip(highs, lows[1:]), start=1)
    ]
    splits = [
        0,
        *sorted(
            index for gap, index in nlargest(ranges - 1, gaps) if gap >= _MIN_RANGE_GAP
        ),
        len(buckets),
    ]
    # Spark's SQL parser balances a long OR chain; chaining Column operators would nest the expression too deeply.
    predicates = (
        f"(`{column}` >= {lows[start]} AND `{column}` <= {highs[stop - 1]})"
        for start, stop in pairwise(splits)
    )
    return F.expr(" OR ".join(predicates))


def _exclude_retracted(rows: DataFrame) -> DataFrame:
    retracted_ids = rows.filter(F.col("change") == _WITHDRAWN).select("invoice_id")
    return rows.filter(F.col("change") == _ADMITTED).join(
        retracted_ids, "invoice_id", "left_anti"
    )


def _sum_by_day(rows: DataFrame) -> DataFrame:
    return rows.groupBy("purchase_day").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
