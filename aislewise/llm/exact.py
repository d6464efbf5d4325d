"""Exact deduplication with Patricia tries. Texts are compared in full; hashes only determine partitioning.

1. Each input partition inserts its texts into a trie. Every distinct text gets a surrogate key (``ticket``) and emits
   a *group record* (the text, its preferred id and its count) and a *membership record* (the ids under that key).
   Even a text that makes up a third of the table is thus shuffled once per partition, and its ids are never collected
   in a single task.
2. Group records are partitioned by length and content hash and merged in tries, whose terminal nodes keep the
   preferred id. A trie that exceeds its memory budget spills whole subtrees to shared storage for the next round.
3. The resolved groups are joined to the membership records on the surrogate key.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count
from typing import Any, Literal

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aislewise.execution import ArrowBatches, materialize, measure_size_in_bytes
from aislewise.llm.documents import (
    filter_kept_documents,
    map_text_batches,
    to_utf8_bytes,
    text_hash,
)
from aislewise.llm.patricia import PatriciaTrie
from aislewise.operators.columns import union_all

KeepStrategy = Literal["smallest", "largest"]

MAX_TRIE_BYTES = 64 << 20
_ROWS_PER_TRIE = 1 << 18
_BATCH_ROWS, _BATCH_BYTES = 512, 4 << 20

# Unresolved groups set `text`, resolved groups set `text_sha256` instead, and membership records set neither.
_RECORD_SCHEMA = pa.schema(
    {
        "text": pa.binary(),
        "text_sha256": pa.string(),
        "text_hash": pa.int64(),
        "rank": pa.int64(),
        "ticket": pa.int64(),
        "copies": pa.int64(),
        "members": pa.list_(pa.int64()),
    }
)


@dataclass
class _DuplicateGroup:
    """Aggregation state for the ``copies`` of one text: the smallest ``rank`` and its surrogate key (``ticket``).

    ``members`` holds ranks within an input partition, and surrogate keys when merging across partitions.
    """

    text_hash: int
    rank: int | None
    ticket: int
    copies: int
    members: list[int | None]

    def merge(self, other: _DuplicateGroup) -> _DuplicateGroup:
        best = min(
            self,
            other,
            key=lambda group: (
                math.inf if group.rank is None else group.rank,
                group.ticket,
            ),
        )
        self.rank, self.ticket = best.rank, best.ticket
        self.copies += other.copies
        self.members += other.members
        return self


def find_exact_duplicate_groups(
    docs: DataFrame, keep: KeepStrategy = "smallest", trie_bytes: int = MAX_TRIE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` flag and text hashes, with its group's ``keep_id`` and ``group_size``.

    Exactly one row per group of identical texts is ``kept``, even if that row is itself duplicated: the one with the
    smallest or largest id, depending on ``keep``. A null id is kept only if all ids in the group are null. Null and
    empty texts form one group. Each task holds at most roughly ``trie_bytes`` of text.
    """
    # The tries keep the smallest rank. Bitwise NOT reverses the order of ids and is its own inverse.
    apply_order = {"smallest": lambda ids: ids, "largest": F.bitwise_not}[keep]
    schema = from_arrow_schema(_RECORD_SCHEMA)
    ranked_docs = docs.select(
        to_utf8_bytes().alias("text"),
        text_hash(),
        apply_order(F.col("doc_id").cast("long")).alias("rank"),
    )
    # Sorting makes duplicates adjacent and keeps surrogate keys deterministic across task retries.
    ranked_docs = ranked_docs.sortWithinPartitions("text_hash", "rank")
    records = map_text_batches(
        ranked_docs, partial(_deduplicate_partition, budget=trie_bytes), schema
    )

    partition_keys = [F.length("text"), F.coalesce("text_hash", "ticket")]
    resolve_groups = partial(_resolve_duplicate_groups, budget=trie_bytes)
    rounds = [
        materialize(
            map_text_batches(
                records.repartition(*partition_keys), resolve_groups, schema
            )
        )
    ]
    while spilled_bytes := measure_size_in_bytes(
        spilled := rounds[-1].where("text IS NOT NULL")
    ):
        spilled = spilled.repartition(
            math.ceil(2 * spilled_bytes / trie_bytes),
            *partition_keys,
            F.lit(len(rounds)),
        )
        rounds.append(materialize(map_text_batches(spilled, resolve_groups, schema)))

    resolved = union_all(rounds).where("text IS NULL")
    memberships = resolved.where("text_sha256 IS NULL").select(
        F.col("ticket").alias("holder"), F.col("members").alias("ranks")
    )
    groups = (
        resolved.where("text_sha256 IS NOT NULL")
        .withColumn("holder", F.explode("members"))
        .drop("members")
    )
    keep_index = F.coalesce(F.array_position("ranks", F.col("rank")) - 1, F.lit(0))
    return (
        groups.join(memberships, "holder")
        .withColumn(
            "kept_place",
            F.when(F.col("holder") == F.col("ticket"), keep_index).otherwise(-1),
        )
        .select("*", F.posexplode("ranks").alias("place", "own_rank"))
        .select(
            apply_order(F.col("own_rank")).alias("doc_id"),
            apply_order(F.col("rank")).alias("keep_id"),
            F.col("copies").alias("group_size"),
            (F.col("place") == F.col("kept_place")).alias("kept"),
            "text_sha256",
            "text_hash",
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, keep: KeepStrategy = "smallest"
) -> DataFrame:
    """Deduplicate ``docs`` by text, keeping the row that :func:`find_exact_duplicate_groups` selects for each group."""
    return filter_kept_documents(docs, find_exact_duplicate_groups(docs, keep))


def _deduplicate_partition(batches: ArrowBatches, budget: int) -> ArrowBatches:
    def build_tries() -> Iterator[PatriciaTrie[_DuplicateGroup]]:
        trie = PatriciaTrie(_DuplicateGroup.merge)
        for row_number, (text, hash_value, rank) in enumerate(_rows(batches), start=1):
            trie.insert(text, _DuplicateGroup(hash_value, rank, 0, 1, [rank]))
            if trie.size > budget or row_number % _ROWS_PER_TRIE == 0:
                yield trie
                trie = PatriciaTrie(_DuplicateGroup.merge)
        yield trie

    def iter_records() -> Iterator[dict[str, Any]]:
        entries = (entry for trie in build_tries() for entry in trie.items())
        for surrogate_key, (text, group) in zip(
            count(TaskContext.get().partitionId() << 36), entries
        ):
            yield {"ticket": surrogate_key, "members": group.members}
            yield {
                **vars(group),
                "text": text,
                "ticket": surrogate_key,
                "members": [surrogate_key],
            }

    return _to_record_batches(iter_records())


def _resolve_duplicate_groups(batches: ArrowBatches, budget: int) -> ArrowBatches:
    def iter_records() -> Iterator[dict[str, Any]]:
        trie = PatriciaTrie(_DuplicateGroup.merge)
        for text, _, *fields in _rows(batches):
            group = _DuplicateGroup(*fields)
            if text is None or not trie.insert(text, group):
                yield {**vars(group), "text": text}
            elif trie.size > budget:
                yield from (
                    {**vars(group), "text": text}
                    for text, group in trie.spill(budget * 3 // 4)
                )
        for text, group in trie.items():
            yield {**vars(group), "text_sha256": hashlib.sha256(text).hexdigest()}

    return _to_record_batches(iter_records())


def _rows(batches: ArrowBatches) -> Iterator[tuple]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_ROWS):
            yield from zip(*batch.slice(start, _BATCH_ROWS).to_pydict().values())


def _to_record_batches(records: Iterable[dict[str, Any]]) -> ArrowBatches:
    buffer, buffer_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffer_bytes += (
            len(record.get("text") or b"") + 8 * len(record["members"]) + 256
        )
        if buffer_bytes > _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
