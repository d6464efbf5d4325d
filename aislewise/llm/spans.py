"""Document byte spans as NumPy records, with conversions to and from per-document Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from aislewise.execution import ArrowBatches
from aislewise.llm.arrays import (
    PADDING,
    TextBuffer,
    counts_to_offsets,
    find_group_offsets,
    counts_to_group_ids,
    to_list_array,
    iter_chunk_slices,
    ranges,
)
from aislewise.llm.parcels import Records

# The variant field is a checksum of the text that distinguishes documents with the same id.
SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<u4"), ("start", "<i4"), ("length", "<i4")]
)
SPANS_TYPE = "array<struct<start: int, length: int>>"
DOCUMENT_SPANS_SCHEMA = f"doc_id long, variant long, spans {SPANS_TYPE}"

_SPAN_CHUNK_BYTES = 1 << 17


def cast_spans(spans: Records, dtype: np.dtype, **fields: np.ndarray | int) -> Records:
    """Copy the span fields into records of ``dtype`` and set the given ``fields``; other fields default to 0."""
    records = np.zeros(len(spans), dtype)
    for name, values in (
        {name: spans[name] for name in SPAN_DTYPE.names} | fields
    ).items():
        records[name] = values
    return records


def merge_spans(spans: Records) -> Records:
    """Merge overlapping or adjacent spans and sort them by document and start offset."""
    spans = spans.take(
        np.lexsort(
            [spans["variant"].astype(np.int64) << 31 | spans["start"], spans["doc_id"]]
        )
    )
    doc_offsets = (
        counts_to_group_ids(
            np.diff(find_group_offsets(spans["doc_id"], spans["variant"]))
        )
        << 32
    )
    starts = doc_offsets + spans["start"]
    max_ends = np.maximum.accumulate(starts + spans["length"])
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = starts[1:] > max_ends[:-1]
    offsets = np.flatnonzero(is_boundary)
    return cast_spans(
        spans.take(offsets[:-1]),
        SPAN_DTYPE,
        length=max_ends[offsets[1:] - 1] - starts[offsets[:-1]],
    )


def spans_by_document(spans: Records) -> ArrowBatches:
    """Yield a ``DOCUMENT_SPANS_SCHEMA`` batch with one row of merged spans per document."""
    spans = merge_spans(spans)
    offsets = find_group_offsets(spans["doc_id"], spans["variant"])
    first_spans = spans.take(offsets[:-1])
    structs = pa.StructArray.from_arrays(
        [spans["start"].copy(), spans["length"].copy()], ["start", "length"]
    )
    columns = [
        first_spans["doc_id"].copy(),
        first_spans["variant"].astype(np.int64),
        to_list_array(structs, offsets),
    ]
    yield pa.record_batch(columns, ["doc_id", "variant", "spans"])


def iter_span_chunks(
    batch: pa.RecordBatch, width: int
) -> Iterator[tuple[Records, TextBuffer]]:
    """Yield the ``spans`` of a batch of documents together with their bytes, in chunks of bounded size.

    Long spans are split so that each window of ``width`` bytes falls in exactly one of the resulting spans.
    """
    row_indices, structs = (
        batch["spans"].value_parent_indices().to_numpy(),
        batch["spans"].flatten(),
    )
    starts, lengths = (structs.field(name).to_numpy() for name in ("start", "length"))
    split_counts = np.maximum(-((width - 1 - lengths) // _SPAN_CHUNK_BYTES), 0)
    row_indices, split_offsets = np.repeat(
        row_indices, split_counts
    ), _SPAN_CHUNK_BYTES * ranges(0, split_counts)

    spans = np.zeros(len(row_indices), SPAN_DTYPE)
    spans["doc_id"], spans["variant"] = (
        batch[name].take(row_indices).to_numpy() for name in ("doc_id", "variant")
    )
    spans["start"] = np.repeat(starts, split_counts) + split_offsets
    spans["length"] = np.minimum(
        np.repeat(lengths, split_counts) - split_offsets, _SPAN_CHUNK_BYTES + width - 1
    )

    texts = batch["text"].cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    buffer_starts = (
        np.frombuffer(offsets, np.int64)[texts.offset + row_indices] + spans["start"]
    )
    for chunk in iter_chunk_slices(spans["length"], 2 * _SPAN_CHUNK_BYTES):
        view, sizes = memoryview(data), spans["length"][chunk]
        parts = [
            view[start : start + size]
            for start, size in zip(buffer_starts[chunk].tolist(), sizes.tolist())
        ]
        yield spans[chunk], TextBuffer(
            b"".join([*parts, PADDING]), counts_to_offsets(sizes)
        )
