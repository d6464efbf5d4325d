"""Shared helpers for document operators: reading text columns, applying Arrow kernels and filtering rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.execution import ArrowBatches, materialize
from aislewise.llm.arrays import iter_chunk_slices
from aislewise.operators.joins import join_lookup

TEXT_CHUNK_BYTES = 1 << 20
ARROW_BATCH_BYTES = 4 << 20
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Result = TypeVar("Result")


def to_utf8_bytes(column: Column | str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def text_hash() -> Column:
    """Return the ``text_hash`` column, which distinguishes rows that share an id."""
    return F.xxhash64(to_utf8_bytes()).alias("text_hash")


def iter_text_slices(texts: pa.Array, limit: int = TEXT_CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of about ``limit`` bytes to bound kernel memory regardless of Spark's batch size."""
    return iter_chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    return_type: str,
    column: Column | str = "text",
    limit: int = TEXT_CHUNK_BYTES,
) -> Column:
    """Apply ``kernel`` to batches of UTF-8 encoded texts as an Arrow UDF, returning a column of ``return_type``."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return release_memory_after(
            kernel(texts[chunk_slice])
            for texts in batches
            for chunk_slice in iter_text_slices(texts, limit)
        )

    _limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(run, return_type)(to_utf8_bytes(column))


def map_text_batches(
    df: DataFrame,
    function: Callable[[ArrowBatches], ArrowBatches],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` on text rows, limiting the batch size and releasing unused memory after each task."""
    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: release_memory_after(function(batches)), schema
    )


def release_memory_after(results: Iterator[Result]) -> Iterator[Result]:
    """Yield a task's results, then release unused Arrow memory so a reused worker does not keep its peak allocation."""
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def filter_kept_documents(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` marked ``kept`` in ``keep_flags``, which has each row's ``doc_id`` and ``text_hash``.

    Rows with the same id and text are deduplicated. Only dropped or duplicated keys are joined to the documents, so
    the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    join_keys = ["doc_id", "text_hash"]
    key_stats = keep_flags.groupBy(*join_keys).agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicated = materialize(
        key_stats.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    keyed_docs = docs.select("doc_id", text_hash(), F.struct("*").alias("row"))
    kept_docs = join_lookup(
        keyed_docs,
        dropped_or_duplicated.select(*join_keys),
        join_keys,
        "left_anti",
        null_safe=True,
    )
    duplicate_keys = dropped_or_duplicated.filter("kept").select(*join_keys)
    if not duplicate_keys.isEmpty():
        kept_docs = kept_docs.unionByName(
            join_lookup(
                keyed_docs, duplicate_keys, join_keys, "left_semi", null_safe=True
            ).dropDuplicates(join_keys)
        )
    return kept_docs.select("row.*")


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is configured, since several copies of each batch are held in memory."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)
