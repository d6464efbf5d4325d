"""Feature rows cached on the executors for iterative algorithms.

Every pass follows the same pattern: send a small model to the tasks, compute a fixed-size partial result per
partition, and merge the partial results. No pass shuffles the feature rows.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches, block_count, cached, map_in_arrow_buffered
from aislewise.operators.columns import require_columns

FEWEST_ROWS_PER_TASK = 1_000
MOST_ROWS_PER_TASK = 500_000
RESULTS_PER_MERGE = 32
BYTES_PER_MERGE = 64 << 20
BYTES_PER_FETCH = 16 << 20

_PICKLE_SCHEMA = "box binary"


class Batch(NamedTuple):
    """A batch of :class:`PointSet` rows: their keys, feature matrix and one column per label assignment."""

    ids: np.ndarray
    matrix: np.ndarray
    labels: np.ndarray


@dataclass(frozen=True)
class PointSet:
    """A distributed matrix of ``count`` rows with no missing values. Lost partitions are recomputed from the source."""

    packed: DataFrame
    tasks: int
    count: int
    features: tuple[str, ...]
    views: tuple[Callable[[Batch], Batch], ...] = ()
    batch_rows: int = 0

    @classmethod
    @contextmanager
    def of(
        cls,
        df: DataFrame,
        key: str,
        features: Sequence[str],
        labels: Sequence[str] = (),
    ) -> Iterator[PointSet]:
        """Cache the ``features`` and integer ``labels`` of ``df`` for the duration of a ``with`` block.

        Partitioning depends only on the row count and the unique ``key``, and results are merged in partition order.
        This makes results bit-for-bit reproducible regardless of the table's storage layout or the number of cores.
        """
        require_columns(df, [key, *features, *labels])
        row_count = df.count()
        num_partitions = block_count(
            row_count, FEWEST_ROWS_PER_TASK, MOST_ROWS_PER_TASK
        )

        def serialize_batches(record_batches: ArrowBatches) -> ArrowBatches:
            for batch in record_batches:
                matrix = _stack_columns(batch, features, np.float64)
                if not np.isfinite(matrix).all():
                    raise ValueError(
                        "Features must be filled and finite; impute or drop the other rows first."
                    )
                yield _pickle_to_batch(
                    (
                        batch[key].to_numpy(),
                        matrix,
                        _stack_columns(batch, labels, np.int64),
                    )
                )

        points_df = df.select(F.col(key).cast("long"), *features, *labels)
        points_df = points_df.repartition(num_partitions, key).sortWithinPartitions(key)
        with cached(
            map_in_arrow_buffered(points_df, serialize_batches, _PICKLE_SCHEMA)
        ) as packed_df:
            yield cls(packed_df, num_partitions, row_count, tuple(features))

    @property
    def spark(self) -> SparkSession:
        """The Spark session of the cached DataFrame."""
        return self.packed.sparkSession

    def rescaled(self, centre: np.ndarray, scale: np.ndarray) -> PointSet:
        """Return a view of the rows as ``(row - centre) / scale``, without caching a second copy."""
        return self._viewed(
            lambda batch: batch._replace(matrix=(batch.matrix - centre) / scale)
        )

    def labelled(
        self, label_fns: Sequence[Callable[[np.ndarray], np.ndarray]]
    ) -> PointSet:
        """Return a view with one label column per function, each computed from the feature matrix."""
        return self._viewed(
            lambda batch: batch._replace(
                labels=np.column_stack(
                    [label_fn(batch.matrix) for label_fn in label_fns]
                )
            )
        )

    def relabelled(self, label: Callable[[Batch], np.ndarray]) -> PointSet:
        """Return a view with a single label column, which may be derived from the keys and existing labels."""
        return self._viewed(lambda batch: batch._replace(labels=label(batch)[:, None]))

    def in_batches_of(self, rows: int) -> PointSet:
        """Return a view that coalesces each partition's batches until they hold at least ``rows`` rows."""
        return replace(self, batch_rows=rows)

    def label_table(self) -> DataFrame:
        """Return each row's ``id`` and its ``label`` from the first label column."""
        read_batches = self._reader()

        def extract_labels(record_batches: ArrowBatches) -> ArrowBatches:
            return (
                pa.record_batch({"id": batch.ids, "label": batch.labels[:, 0]})
                for batch in read_batches(record_batches)
            )

        return map_in_arrow_buffered(self.packed, extract_labels, "id long, label long")

    def aggregate(
        self,
        map_fn: Callable[[Batch], Any],
        merge_fn: Callable[[Any, Any], Any] = np.add,
        result_bytes: int = 1,
    ) -> Any:
        """Apply ``map_fn`` to every batch and combine the results with ``merge_fn``.

        Partial results, of ``result_bytes`` each, are tree-reduced until few enough remain to collect on the driver.
        Larger results lower the number merged per task.
        """
        if not self.count:
            raise ValueError("There are no rows to work on.")
        read_batches = self._reader()

        def reduce_partition(results: Iterator[Any]) -> ArrowBatches:
            for first in results:
                yield _pickle_to_batch(reduce(merge_fn, results, first))

        partials_df = self.packed.mapInArrow(
            lambda batches: reduce_partition(map(map_fn, read_batches(batches))),
            _PICKLE_SCHEMA,
        )
        num_partitions = self.tasks
        collect_limit = min(RESULTS_PER_MERGE, max(1, BYTES_PER_FETCH // result_bytes))
        fan_in = min(RESULTS_PER_MERGE, max(2, BYTES_PER_MERGE // result_bytes))
        while num_partitions > collect_limit:
            num_partitions = math.ceil(num_partitions / fan_in)
            indexed_df = partials_df.withColumn("block", F.spark_partition_id())
            shuffled_df = indexed_df.repartitionById(
                num_partitions, F.col("block") % num_partitions
            ).sortWithinPartitions("block")
            partials_df = shuffled_df.mapInArrow(
                lambda batches: reduce_partition(_unpickle_batches(batches)),
                _PICKLE_SCHEMA,
            )
        return reduce(merge_fn, _unpickle_batches(partials_df.toArrow().to_batches()))

    def vectors(self, map_fn: Callable[[Batch], np.ndarray]) -> DataFrame:
        """Apply ``map_fn`` to every batch and return the resulting matrix rows as the DataFrame column ``vector``."""
        read_batches = self._reader()

        def compute_vectors(record_batches: ArrowBatches) -> ArrowBatches:
            return (
                pa.record_batch({"vector": matrix_to_vectors(map_fn(batch))})
                for batch in read_batches(record_batches)
            )

        return map_in_arrow_buffered(
            self.packed, compute_vectors, "vector array<double>"
        )

    def sample(
        self,
        size: int,
        seed: int,
        weight: Callable[[np.ndarray], np.ndarray] | None = None,
    ) -> Batch:
        """Sample about ``size`` rows, uniformly or in proportion to ``weight(matrix)``, and sort them by key."""
        weight_fn = weight or (lambda matrix: np.ones(len(matrix)))
        total_weight = (
            self.aggregate(lambda batch: weight(batch.matrix).sum())
            if weight
            else self.count
        )

        def sample_batch(batch: Batch) -> list[np.ndarray]:
            is_sampled = hash_to_uniform(
                batch.ids, seed
            ) * total_weight < size * weight_fn(batch.matrix)
            return [array[is_sampled] for array in batch]

        arrays = self.aggregate(
            sample_batch,
            lambda left, right: [np.concatenate(pair) for pair in zip(left, right)],
        )
        return Batch(*(array[np.argsort(arrays[0])] for array in arrays))

    def _reader(self) -> Callable[[Iterable[pa.RecordBatch]], Iterator[Batch]]:
        """Return a function that deserializes batches and applies the views.

        The function must not capture ``self``, which cannot be serialized to executors.
        """
        views, batch_rows = self.views, self.batch_rows

        def apply_views(arrays: tuple) -> Batch:
            return reduce(lambda batch, view: view(batch), views, Batch(*arrays))

        return lambda batches: map(
            apply_views,
            (
                _coalesce_batches(_unpickle_batches(batches), batch_rows)
                if batch_rows
                else _unpickle_batches(batches)
            ),
        )

    def _viewed(self, view: Callable[[Batch], Batch]) -> PointSet:
        return replace(self, views=(*self.views, view))


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert an ``array<double>`` column to a matrix, with NaN for null elements."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an ``array<double>`` column."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _pickle_to_batch(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"box": [pickle.dumps(value)]})


def _unpickle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["box"]
    )


def _coalesce_batches(batches: Iterable[tuple], rows: int) -> Iterator[tuple]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(ids) for ids, _, _ in buffer) >= rows:
            combined, buffer = tuple(map(np.concatenate, zip(*buffer))), []
            yield combined
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _stack_columns(
    rows: pa.RecordBatch, columns: Sequence[str], dtype: type
) -> np.ndarray:
    matrix = np.empty((len(rows), len(columns)), dtype)
    for col_idx, name in enumerate(columns):
        matrix[:, col_idx] = rows[name].to_numpy(zero_copy_only=False)
    return matrix


def hash_to_uniform(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each id to a value in [0, 1) that depends only on the id and seed, using the SplitMix64 finaliser."""
    bits = ids.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ (bits >> 31)) >> 11) / 2.0**53
