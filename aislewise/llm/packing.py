"""Pack tokenized documents into fixed-length training sequences, splitting only documents that are too long.

Spark tokenizes the documents, builds a histogram of piece lengths and assigns each piece a row number. Bin packing is
planned on the histogram, whose size is bounded by the sequence length, and the plan is joined back by row number.
Packing is therefore global rather than per partition, and wastes no more space at 100 TB than it would on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.execution import (
    ArrowBatches,
    collect_bounded,
    create_local_df,
    materialize,
)
from aislewise.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    counts_to_group_ids,
    ranges,
)
from aislewise.llm.bin_plan import plan_bins
from aislewise.llm.bpe import ENCODE_CHUNK_BYTES, BytePairCodec
from aislewise.llm.documents import map_text_batches, to_utf8_bytes, iter_text_slices
from aislewise.operators.joins import join_lookup
from aislewise.operators.ranking import with_position

_SLOT_SCHEMA = "length long, first long, stop long, per_sequence long, first_sequence long, first_offset long"


def tokenize_and_split(
    docs: DataFrame, codec: BytePairCodec, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces of ``capacity`` tokens.

    The first piece may be shorter. Each piece has a ``doc_id``, a ``piece`` index, the ``start`` and ``length`` of its
    tokens, and their ``ids`` as little-endian 32-bit integers. Null or empty text yields a single one-token piece.
    Rows are split independently, even if their ids are null or duplicated.
    """

    def split_batch(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
        encoded = codec.encode_batch(texts)
        offsets = encoded.offsets.to_numpy().astype(np.int64)
        token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        row_indices = counts_to_group_ids(piece_counts)
        piece_indices = ranges(0, piece_counts)
        stops = (
            doc_lengths[row_indices]
            - (piece_counts[row_indices] - 1 - piece_indices) * capacity
        )
        lengths = np.minimum(stops, capacity)
        packed_ids = to_binary_array(
            token_ids.astype("<u4"), 4 * counts_to_offsets(lengths)
        ).cast(pa.binary())
        columns = [
            doc_ids.take(row_indices),
            piece_indices.astype(np.int32),
            stops - lengths,
            lengths,
            packed_ids,
        ]
        return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])

    def split_partition(batches: ArrowBatches) -> ArrowBatches:
        for doc_ids, texts in batches:
            for chunk_slice in iter_text_slices(texts, ENCODE_CHUNK_BYTES):
                yield split_batch(doc_ids[chunk_slice], texts[chunk_slice])

    doc_texts = docs.select(F.col("doc_id").cast("long"), to_utf8_bytes().alias("text"))
    return map_text_batches(
        doc_texts,
        split_partition,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in that sequence, with no gaps between pieces.

    Pieces of equal length fill their slots in ``doc_id`` and ``piece`` order; duplicate rows each get their own slot.
    All columns of ``pieces`` are materialized and shuffled, so drop ``ids`` first if only the layout is needed.
    """
    piece_rows = materialize(
        pieces.drop("sequence_id", "offset").select(
            "length", F.struct("*").alias("row")
        )
    )
    length_counts = dict(
        collect_bounded(
            piece_rows.groupBy("length").count(), capacity, "different lengths"
        )
    )
    if not all(length and 0 < length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    numbered_pieces = with_position(piece_rows, ["length", "row.doc_id", "row.piece"])
    slots = create_local_df(
        pieces.sparkSession, _iter_slots(length_counts, capacity), _SLOT_SCHEMA
    )
    return (
        join_lookup(numbered_pieces, slots, ["length"])
        .filter("position >= first AND position < stop")
        .selectExpr(
            "row.*",
            "first_sequence + (position - first) DIV per_sequence AS sequence_id",
            "first_offset + (position - first) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    token_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            "parts.offset",
        )
        .withColumnRenamed("offset", "offsets")
    )


def _iter_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """For each packing pattern and piece length in it, yield the range of piece positions assigned to those slots."""
    lengths = sorted(length_counts)
    next_position = dict(
        zip(
            lengths,
            accumulate((length_counts[length] for length in lengths), initial=1),
        )
    )
    sequence_id = 0
    for num_bins, pattern in plan_bins(length_counts, capacity):
        offset = 0
        for length, per_sequence in pattern.items():
            yield length, next_position[length], next_position[
                length
            ] + num_bins * per_sequence, per_sequence, sequence_id, offset
            next_position[length] += num_bins * per_sequence
            offset += length * per_sequence
        sequence_id += num_bins
