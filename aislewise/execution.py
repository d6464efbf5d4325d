"""Spark execution helpers for checkpointing, partitioning, size checks and concurrency."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

BROADCAST_THRESHOLD_KEY = "spark.aislewise.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
MAX_CONCURRENT_ACTIONS = 8
MIN_BLOCKS = 8
HELD_RESULT_BYTES = 256 << 20

ArrowBatches = Iterator[pa.RecordBatch]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="aislewise-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it can be reused and survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    # coalesce(1) tells the planner there is a single partition, so aggregations and sorts avoid a shuffle.
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.rdd.getNumPartitions() <= 1
        else checkpointed_df
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def spread(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() >= parallelism else df.repartition(parallelism)
    )


def compute_task_count(spark: SparkSession, units: int, fewest: int, most: int) -> int:
    """Return the task count for ``units`` of work: one per core, adjusted to ``fewest`` to ``most`` units per task."""
    parallelism = spark.sparkContext.defaultParallelism
    return max(1, min(parallelism, units // fewest), math.ceil(units / most))


def block_count(units: int, fewest: int, most: int) -> int:
    """Return a block count that is independent of cluster size.

    Use this instead of :func:`compute_task_count` when the result depends on the partitioning.
    """
    max_blocks = units // fewest
    return max(
        1, min(max_blocks, MIN_BLOCKS), math.isqrt(max_blocks), math.ceil(units / most)
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_in_arrow_buffered(
    df: DataFrame,
    func: Callable[[ArrowBatches], ArrowBatches],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``mapInArrow``, buffering output until the input is consumed or the buffer exceeds its size limit.

    Large simultaneous transfers in both directions can stall the TCP socket between an executor and its Python worker.
    """

    def map_buffered(batches: ArrowBatches) -> ArrowBatches:
        buffer, buffered_bytes = [], 0
        for output_batch in func(batches):
            buffer.append(output_batch)
            buffered_bytes += output_batch.nbytes
            if buffered_bytes > HELD_RESULT_BYTES:
                yield from buffer
                buffer, buffered_bytes = [], 0
        yield from buffer

    return df.mapInArrow(map_buffered, schema)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows via Arrow, so Spark can read it without starting Python workers."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_aggregates(df: DataFrame, *aggregates: Column) -> Row:
    """Run a global aggregation on ``df`` and collect the single result row."""
    return df.agg(*aggregates).collect()[0]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect ``df`` to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}, but there are more.")
    return rows


def size_in_bytes_agg(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the in-memory size of ``df`` in bytes."""
    row_bytes = sum(
        (_estimate_value_bytes(df[f.name], f.dataType) for f in df.schema),
        F.lit(8).cast("long"),
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def measure_size_in_bytes(df: DataFrame) -> int:
    """Scan ``df`` and return its size as estimated by :func:`size_in_bytes_agg`."""
    return collect_aggregates(df, size_in_bytes_agg(df))[0]


def can_broadcast(spark: SparkSession, size: int) -> bool:
    """Check whether ``size`` bytes, as estimated by :func:`size_in_bytes_agg`, is within the broadcast threshold."""
    return size <= int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column | int:
    if isinstance(kind, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(kind, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
        )
    elif isinstance(kind, (StructType, MapType)):
        payload_bytes = F.octet_length(F.to_json(value))
    else:
        return 8
    return F.coalesce(payload_bytes, F.lit(0)) + 8
