"""Exact top-k inner-product search, using one vector-approximation file (VA-file) per block of vectors.

Vectors and queries are hash-partitioned into blocks of bounded size, and each block is serialized once, the vectors as
a VA-file. Each task processes one partition of VA-files and one partition of query blocks. It scans the approximations
to bound every score, and reads only the few exact vectors that could still beat the results from earlier VA-files.
The partial results are then merged per query.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.execution import materialize, collect_aggregates, compute_task_count
from aislewise.llm.arrays import counts_to_group_ids, ranges
from aislewise.llm.va_file import VaFile, downcast_integers
from aislewise.operators.ranking import top_per_group

BLOCK_COMPONENTS = 1 << 20
BLOCKS_PER_SHELF = 16

_HITS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "query_hash": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
    }
)


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite value."""
    all_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    bits: int = 6,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``count`` top-scoring vectors per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector`` column. A query never matches its own id, and ties are
    broken by the smaller id. Rows with a null id, vector or component are dropped, and duplicate rows are removed.
    Distinct queries that share an id are ranked separately. Vectors may differ in length; shorter ones are
    zero-padded. Each component is approximated with 1 to 8 ``bits``.
    """
    if count < 1 or not 1 <= bits <= 8:
        raise ValueError("The count must be at least 1, and the bits from 1 to 8.")

    def pack_va_file(rows: pa.Table) -> tuple[np.ndarray, ...]:
        return tuple(VaFile.build(rows["vec_id"].to_numpy(), _to_matrix(rows), bits))

    def pack_queries(rows: pa.Table) -> tuple[np.ndarray, ...]:
        return (
            rows["vec_id"].to_numpy(),
            rows["row_hash"].to_numpy(),
            downcast_integers(_to_matrix(rows)),
        )

    queries, num_query_blocks = _pack_blocks(
        queries, pack_queries, block_components, extra=count * len(_HITS_SCHEMA)
    )
    va_files, num_files = _pack_blocks(vectors, pack_va_file, block_components, extra=1)
    file_partitions = compute_task_count(
        va_files.sparkSession, num_files, 1, BLOCKS_PER_SHELF
    )
    query_partitions = math.ceil(num_query_blocks / BLOCKS_PER_SHELF)

    def replicate_to_tasks(
        blocks: DataFrame, first_task: Column, num_tasks: int, step: int
    ) -> GroupedData:
        tasks = F.explode(
            F.sequence(first_task, first_task + (num_tasks - 1) * step, F.lit(step))
        )
        return (
            blocks.withColumn("task", tasks)
            .repartitionById(file_partitions * query_partitions, "task")
            .groupBy("task")
        )

    queries_by_task = replicate_to_tasks(
        queries, F.col("block") % query_partitions * file_partitions, file_partitions, 1
    )
    files_by_task = replicate_to_tasks(
        va_files, F.col("block") % file_partitions, query_partitions, file_partitions
    )
    hits = queries_by_task.cogroup(files_by_task).applyInArrow(
        lambda query_blocks, files: pa.Table.from_batches(
            list(_search_va_files(query_blocks, files, count)), _HITS_SCHEMA
        ),
        from_arrow_schema(_HITS_SCHEMA),
    )
    top_hits = top_per_group(
        hits, ["query_id", "query_hash"], [F.desc("score"), "vec_id"], count, "rank"
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _pack_blocks(
    rows: DataFrame,
    pack: Callable[[pa.Table], tuple],
    block_components: int,
    extra: int,
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one serialized row per ``block``, and the number of blocks.

    Each block holds about ``block_components`` components, counting an overhead of ``extra`` per row.
    """
    rows = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    ).dropna()
    rows = materialize(
        rows.where(~F.exists("vector", lambda component: component.isNull())).distinct()
    )
    num_blocks = math.ceil(
        (collect_aggregates(rows, F.sum(F.size("vector") + extra))[0] or 1)
        / block_components
    )
    rows = rows.withColumn("row_hash", F.xxhash64("vec_id", "vector"))

    def serialize_block(block: pa.Table) -> pa.Table:
        return pa.table(
            {"block": block["block"][:1], "packed": [pickle.dumps(pack(block))]}
        )

    rows_by_block = rows.withColumn(
        "block", F.pmod("row_hash", num_blocks).cast("int")
    ).groupBy("block")
    return (
        rows_by_block.applyInArrow(serialize_block, "block int, packed binary"),
        num_blocks,
    )


def _search_va_files(
    query_blocks: pa.Table, va_files: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    for query_ids, hashes, queries in _unpack_blocks(query_blocks):
        hits = np.zeros((3, 0), np.int64)
        floors = np.full(len(queries), -np.inf)
        for va_file in map(VaFile._make, _unpack_blocks(va_files)):
            ids, scores, _ = zip(
                *va_file.search(query_ids, queries.astype(np.int64), count, floors)
            )
            hits = np.hstack(
                [
                    hits,
                    [
                        counts_to_group_ids(list(map(len, ids))),
                        np.concatenate(ids),
                        np.concatenate(scores),
                    ],
                ]
            )
            hits = _top_k_per_query(hits, count, floors)
        query_indices, ids, scores = np.ascontiguousarray(hits)
        yield pa.record_batch(
            [query_ids[query_indices], hashes[query_indices], ids, scores],
            schema=_HITS_SCHEMA,
        )


def _top_k_per_query(hits: np.ndarray, count: int, floors: np.ndarray) -> np.ndarray:
    """Keep the top ``count`` (query, id, score) columns per query, and set ``floors`` in place to the k-th scores."""
    hits = hits[:, np.lexsort([hits[1], -hits[2], hits[0]])]
    query_indices, _, scores = hits
    rank = np.arange(1, len(query_indices) + 1) - np.searchsorted(
        query_indices, query_indices
    )
    floors[query_indices[rank == count]] = scores[rank == count]
    return hits[:, rank <= count]


def _unpack_blocks(blocks: pa.Table) -> Iterator[tuple]:
    return (pickle.loads(block.as_buffer()) for block in blocks["packed"])


def _to_matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[counts_to_group_ids(lengths), ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
