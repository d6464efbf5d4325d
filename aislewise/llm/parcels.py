"""Shuffle billions of small records as compressed blocks (parcels), since Spark's row overhead would exceed the data."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches
from aislewise.llm.arrays import find_group_offsets, mix_bits
from aislewise.llm.documents import release_memory_after

PARCEL_SCHEMA = "bucket long, parcel binary"

# A task buffers and sorts about HELD_BYTES of records at a time, and splits them into at most FAN_OUT parcels.
HELD_BYTES = 16 << 20
FAN_OUT = 8_192

Records = np.ndarray


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions records of the NumPy dtype ``layout`` by ``key`` into ``buckets`` buckets.

    ``combine`` is a combiner that may pre-aggregate any subset of records. It runs wherever records are buffered,
    which reduces skew from hot keys. With more buckets than ``fan_out``, a single shuffle would produce tiny parcels,
    so records are radix-partitioned over several shuffles, starting with the leading digits of the bucket id.
    """

    layout: np.dtype
    key: str
    buckets: int
    combine: Callable[[Records], Iterable[Records]]
    fan_out: int = FAN_OUT

    def send(self, records: Iterable[Records]) -> ArrowBatches:
        """Serialize records into ``PARCEL_SCHEMA`` rows within a map task."""
        return self._parcels(records, self._strides()[0])

    def receive(
        self,
        parcels: DataFrame,
        reducer: Callable[[Records], ArrowBatches],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``parcels`` and apply ``reducer`` to all records of each bucket to produce rows of ``schema``."""
        for stride in self._strides()[1:]:
            salt = F.spark_partition_id() % (stride * self.fan_out)
            parcels = parcels.withColumn("lane", salt).groupBy("bucket", "lane")
            parcels = parcels.applyInArrow(
                _with_iterator_type_hints(partial(self._relay, stride=stride)),
                PARCEL_SCHEMA,
            )
        return parcels.groupBy("bucket").applyInArrow(
            _with_iterator_type_hints(lambda batches: reducer(self._collect(batches))),
            schema,
        )

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _relay(self, batches: ArrowBatches, stride: int) -> ArrowBatches:
        return self._parcels(self._unpack(batches), stride)

    def _collect(self, batches: ArrowBatches) -> Records:
        buffer, buffered_bytes, combine_threshold = [], 0, 4 * HELD_BYTES
        for records in self._unpack(batches):
            buffer.append(records)
            buffered_bytes += records.nbytes
            if buffered_bytes > combine_threshold:
                buffer = list(self.combine(concat_records(buffer)))
                buffered_bytes = sum(records.nbytes for records in buffer)
                combine_threshold = max(combine_threshold, 2 * buffered_bytes)
        return concat_records(buffer)

    def _parcels(self, records: Iterable[Records], stride: int) -> ArrowBatches:
        compressor = zstandard.ZstdCompressor(level=1)
        for chunk in _buffer_records(
            chain.from_iterable(
                map(self.combine, _buffer_records(records, HELD_BYTES))
            ),
            HELD_BYTES // 2,
        ):
            buckets = (mix_bits(chunk[self.key]) % self.buckets // stride).view(
                np.int64
            )
            order = np.argsort(
                (buckets % self.fan_out).astype(np.uint16), kind="stable"
            )
            buckets, record_bytes = buckets[order], chunk.view(np.uint8).reshape(
                len(chunk), -1
            )
            bounds = find_group_offsets(buckets)
            parts = (
                record_bytes.take(order[start:stop], axis=0)
                for start, stop in zip(bounds, bounds[1:])
            )
            # Byte-transpose the numeric fields for better compression. Text compresses best in its original order.
            payloads = (
                part[:, : self._numbers].T.tobytes()
                + part[:, self._numbers :].tobytes()
                for part in parts
            )
            yield pa.record_batch(
                {
                    "bucket": buckets[bounds[:-1]],
                    "parcel": list(map(compressor.compress, payloads)),
                }
            )

    def _unpack(self, batches: ArrowBatches) -> Iterator[Records]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            for parcel in batch["parcel"]:
                payload = np.frombuffer(
                    decompressor.decompress(parcel.as_py()), np.uint8
                )
                count = len(payload) // self.layout.itemsize
                numeric_bytes = payload[: count * self._numbers]
                text_bytes = payload[count * self._numbers :]
                record_bytes = np.hstack(
                    [numeric_bytes.reshape(-1, count).T, text_bytes.reshape(count, -1)]
                )
                yield record_bytes.ravel().view(self.layout)

    @property
    def _numbers(self) -> int:
        """The size in bytes of the numeric fields, which precede the optional trailing ``text`` field."""
        return (
            self.layout.fields["text"][1]
            if "text" in self.layout.names
            else self.layout.itemsize
        )


def concat_records(parts: list[Records]) -> Records:
    """Concatenate structured arrays as raw bytes, avoiding the slow field-by-field copy in ``np.concatenate``."""
    return np.concatenate([part.view(np.uint8) for part in parts]).view(parts[0].dtype)


def _buffer_records(records: Iterable[Records], flush_bytes: int) -> Iterator[Records]:
    buffer, buffered_bytes = [], 0
    for part in records:
        buffer.append(part)
        buffered_bytes += part.nbytes
        if buffered_bytes >= flush_bytes:
            chunk = concat_records(buffer)
            buffer = []
            buffered_bytes = 0
            yield chunk
    if buffered_bytes:
        yield concat_records(buffer)


def _with_iterator_type_hints(
    function: Callable[[ArrowBatches], ArrowBatches],
) -> Callable[[ArrowBatches], ArrowBatches]:
    """Wrap ``function`` with the type hints that make Spark pass each group as an iterator of batches."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return release_memory_after(function(batches))

    return wrapper
