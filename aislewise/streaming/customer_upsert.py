"""Upsert customers from CSV exports that may arrive out of order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from aislewise.execution import run_in_parallel, materialize
from aislewise.operators.ranking import top_per_group
from aislewise.sources.csv_lines import STATUS_OK, parse_records, get_rejected_lines
from aislewise.sources.schemas import CUSTOMERS
from aislewise.streaming.batches import (
    INITIAL_LOAD_BATCH_ID,
    BatchTable,
    start_foreach_batch,
)

_RECORD_SCHEMA = (
    StructType([*CUSTOMERS.schema])
    .add("line_id", "long")
    .add("exported_at", "timestamp")
)
_REJECT_SCHEMA = (
    StructType()
    .add("line_id", "long")
    .add("file_name", "string")
    .add("line_no", "long")
    .add("reason", "string")
    .add("line_text", "string")
)


class CustomerUpsert:
    """Maintains the ``customers`` table and a ``quarantine`` table of invalid lines under ``folder``.

    Each record stores its export timestamp, so the latest export takes precedence regardless of arrival order.
    """

    def __init__(
        self, spark: SparkSession, folder: str, compact_every: int = 20
    ) -> None:
        self._folder = folder
        self._compact_every = compact_every
        self.customers = BatchTable(
            spark, f"{folder}/customers", _RECORD_SCHEMA, _get_latest_records
        )
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", _REJECT_SCHEMA, lambda df: df.distinct()
        )

    def start(
        self, snapshot: DataFrame, lines: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start upserting a stream of export lines, initializing the table from ``snapshot`` on the first run."""
        if INITIAL_LOAD_BATCH_ID not in self.customers.batches():
            self.customers.record(INITIAL_LOAD_BATCH_ID, snapshot)
        return start_foreach_batch(lines, self.apply, self._folder, interval)

    def apply(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch's valid lines and quarantine the invalid ones."""
        parsed = materialize(parse_records(lines, CUSTOMERS.schema))
        records = _get_latest_records(
            parsed.filter(F.col("status") == STATUS_OK).select(*_RECORD_SCHEMA.names)
        )
        updates = [
            (self.customers, records),
            (self.quarantine, get_rejected_lines(parsed)),
        ]
        run_in_parallel(
            lines.sparkSession,
            [partial(table.record, batch_id, df) for table, df in updates],
        )
        for table, _ in updates:
            table.compact(batch_id, self._compact_every)


def _get_latest_records(records: DataFrame) -> DataFrame:
    newest_first = [F.desc_nulls_last("exported_at"), F.desc("line_id")]
    return top_per_group(records, ["customer_id"], newest_first, 1, "_rank").drop(
        "_rank"
    )
