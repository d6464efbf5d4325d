"""Write streaming micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from aislewise.execution import cached, create_local_df
from aislewise.session import SETTINGS, STATE_STORE_SETTING
from aislewise.sources.files import list_committed_versions, escape_glob, write_files
from aislewise.sources.outputs import new_version_path

# Streaming batch IDs start at 1; this ID is reserved for a table's initial load.
INITIAL_LOAD_BATCH_ID = 0
_NO_BATCH = -1


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read Parquet table with a change directory per batch; ``fold`` merges changes into current rows.

    Writes are idempotent: a replayed batch reuses its ID, and only one attempt per ID is read. ``fold`` must accept
    its own output among the changes, because :meth:`compact` stores that output.
    """

    spark: SparkSession
    path: str
    schema: StructType
    fold: Callable[[DataFrame], DataFrame] | None = None

    def record(self, batch_id: int, changes: DataFrame) -> None:
        """Write the changes for one batch."""
        write_files(
            changes.to(self.schema), new_version_path(f"{self.path}/changes", batch_id)
        )

    def batches(self) -> list[int]:
        """Return the IDs of the committed batches."""
        return list(self._versions("changes"))

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        runs = self._runs(before)
        change_paths = self._changes(max(runs, default=_NO_BATCH), before)
        df = self._scan([*runs.values(), *change_paths])
        return self.fold(df) if self.fold and (change_paths or len(runs) > 1) else df

    def compact(self, batch_id: int, every: int) -> None:
        """Compact recent changes into one *run* once per ``every`` batches, so readers open fewer directories.

        Earlier runs are merged in only while they are less than twice the new run's size. Each row is therefore
        rewritten a logarithmic number of times, and large older runs are left untouched. ``fold`` is applied only
        when the run covers the full history.
        """
        if batch_id % every:
            return
        runs = self._runs(before=batch_id)
        paths = self._changes(max(runs, default=_NO_BATCH), batch_id + 1)
        while runs and self._scan([runs[max(runs)]]).count() < 2 * max(
            self._scan(paths).count(), 1
        ):
            paths.append(runs.pop(max(runs)))
        df = (
            self.fold(self._scan(paths))
            if self.fold and not runs
            else self._scan(paths)
        )
        write_files(
            df,
            new_version_path(
                f"{self.path}/{_compaction_subdir(max(runs, default=_NO_BATCH))}",
                batch_id,
            ),
        )

    def _runs(self, before: float) -> dict[int, str]:
        """Return the paths of the latest contiguous runs from the start of the table, keyed by last batch ID."""
        runs = {}
        while versions := self._versions(
            _compaction_subdir(max(runs, default=_NO_BATCH)), before
        ):
            runs[max(versions)] = versions[max(versions)]
        return runs

    def _changes(self, after: int, before: float) -> list[str]:
        return [
            path
            for batch_id, path in self._versions("changes", before).items()
            if batch_id > after
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(escape_glob, paths))

    def _versions(self, subdir: str, before: float = math.inf) -> dict[int, str]:
        versions = list_committed_versions(self.spark, f"{self.path}/{subdir}")
        return {
            batch_id: path for batch_id, path in versions.items() if batch_id < before
        }


def _compaction_subdir(after: int) -> str:
    return "snapshots" if after == _NO_BATCH else f"runs/after-{after}"


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, batch_id)`` every ``interval``. With no interval, process available input and stop."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # A stateful stream commits its state only in the partitions that are computed, so compute them all.
            batch_df.count()
            handler(batch_df, INITIAL_LOAD_BATCH_ID + 1 + batch_id)

    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE_SETTING, None) is None:
        conf.set(STATE_STORE_SETTING, SETTINGS[STATE_STORE_SETTING])
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def deduplicate_by_keys(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, emitting one row per key in the batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a key to the same task, whereas partial aggregation combines
    them before the shuffle. A key is new exactly when its earliest and latest batch timestamps are equal.
    """
    batch_time = F.col("_batch_time")
    value_aggs = [
        F.first(name).alias(name) for name in stream.columns if name not in keys
    ]
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    aggregated = timestamped.groupBy(*keys).agg(
        (F.min(batch_time) == F.max(batch_time)).alias("_is_new"), *value_aggs
    )
    return aggregated.filter("_is_new").select(*stream.columns)


def deduplicate_by_row_hash(stream: DataFrame, num_salts: int = 64) -> DataFrame:
    """Drop exact duplicate rows. The state store holds only row hashes, so its size is independent of row width.

    A first pass salts the hash with up to ``num_salts`` values, so no single task receives all duplicates of a row.
    """
    json_options = {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS", "timeZone": "UTC"}
    digest = F.unhex(F.sha2(F.to_json(F.struct(*stream.columns), json_options), 256))
    salted = stream.withColumns(
        {"_digest": digest, "_lane": F.spark_partition_id() % num_salts}
    )
    return (
        salted.dropDuplicates(["_digest", "_lane"])
        .dropDuplicates(["_digest"])
        .select(*stream.columns)
    )
