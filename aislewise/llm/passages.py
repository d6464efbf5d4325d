"""Remove repeated passages using a depth-limited suffix sort of the whole corpus.

Suffixes are radix-sorted on their first ``width`` bytes only, most significant digit first:

1. The leading digit of a suffix is its anchor (see :func:`~aislewise.llm.suffix_sort.find_anchor_runs`). This pass
   shuffles one small record per run of suffixes, without text. A suffix that is alone in its group is pruned.
2. The remaining suffixes are joined with their text and shuffled by digit, then radix-sorted to the full depth within
   each bucket. Groups that still compare equal are repeated windows; all but those with the smallest id are marked.
3. The marked windows are joined back to their documents as spans.

Windows are compared byte by byte, so the result is exact. A hot (very frequent) anchor would skew its bucket, so the
first pass counts anchors, and suffixes with a hot anchor are first sorted on the map side. Only the earliest
occurrences of each window are shuffled, repartitioned by an additional digit.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.execution import ArrowBatches, materialize, collect_aggregates
from aislewise.llm.arrays import (
    PADDING,
    find_sorted,
    find_group_offsets,
    counts_to_group_ids,
    iter_chunk_slices,
    ranges,
)
from aislewise.llm.documents import map_text_batches, to_utf8_bytes, iter_text_slices
from aislewise.llm.parcels import (
    FAN_OUT,
    PARCEL_SCHEMA,
    Exchange,
    Records,
    concat_records,
)
from aislewise.llm.spans import (
    DOCUMENT_SPANS_SCHEMA,
    SPAN_DTYPE,
    SPANS_TYPE,
    cast_spans,
    merge_spans,
    spans_by_document,
    iter_span_chunks,
)
from aislewise.llm.suffix_sort import (
    find_anchor_runs,
    hash_digit,
    max_run_length,
    find_repeated_windows,
)

WINDOW_BYTES = 50
BUCKET_BYTES = 8 << 20

# An anchor is hot above this fraction of a bucket's windows. Both limits only affect load balance, never the result.
_HOT_ANCHOR_FRACTION = 1 / 64
_MAX_HOT_ANCHORS = 1 << 20
_WINDOWS_PER_BATCH = 1 << 17
_DOCUMENT_KEY = ["doc_id", "variant"]

# ``windows`` is the partial count of windows with this digit; 0 marks a span already known to be shared.
_ANCHOR_DTYPE = np.dtype([*SPAN_DTYPE.descr, ("digit", "<u8"), ("windows", "<u4")])
_PLAIN, _CROWDED, _REPEATED = range(3)


def find_repeated_passages(
    docs: DataFrame,
    width: int = WINDOW_BYTES,
    bucket_bytes: int = BUCKET_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add a ``spans`` column covering the ``width``-byte substrings that also occur in a document with a smaller id.

    Spans are maximal and sorted, with ``start`` and ``length`` measured in UTF-8 bytes. Repeats within a document, or
    between rows with the same id, are ignored. Rows with a null id or a text shorter than ``width`` get no spans and
    never match other rows. Each task sorts the suffixes of about ``bucket_bytes`` of text at a time.
    """
    if width < 1:
        raise ValueError("A window must have at least one byte.")
    total_bytes = collect_aggregates(docs, F.sum(F.octet_length("text")))[0] or 0
    num_tasks = min(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        total_bytes // _WINDOWS_PER_BATCH,
    )
    sorter = _SuffixSort(
        width, max(1, num_tasks, math.ceil(total_bytes / bucket_bytes)), fan_out
    )

    # Rows with a null id get a negative variant, which no checksum can equal. This avoids null join keys, which Spark
    # would filter out on one side only, so both joins can reuse the same shuffle of the documents.
    variant = F.crc32(to_utf8_bytes()) - F.when(F.isnull("doc_id"), 1 << 32).otherwise(
        0
    )
    join_keys = [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("doc_id"),
        variant.alias("variant"),
    ]
    passthrough = docs.drop("doc_id", "text", "spans")
    keyed_docs = docs.select(*join_keys, "text", F.struct(*passthrough).alias("others"))
    has_id = F.col("variant") >= 0
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length(to_utf8_bytes()).alias("length"))
    )

    hot_threshold = _HOT_ANCHOR_FRACTION * total_bytes / sorter.buckets
    candidates, hot_digits = sorter.shared_anchors(
        _select_text_bytes(keyed_docs.withColumn("spans", F.when(has_id, full_span))),
        hot_threshold,
    )
    repeated = sorter.repeated_windows(
        _select_text_bytes(keyed_docs.join(candidates, _DOCUMENT_KEY, "left")),
        hot_digits,
    )
    doc_id = (
        F.when(has_id, F.col("doc_id"))
        .cast(docs.schema["doc_id"].dataType)
        .alias("doc_id")
    )
    spans = F.coalesce("spans", F.array().cast(SPANS_TYPE)).alias("spans")
    return keyed_docs.join(repeated, _DOCUMENT_KEY, "left").select(
        doc_id, "text", "others.*", spans
    )


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Remove the spans found by :func:`find_repeated_passages` from ``text``, and drop documents that become empty.

    A partially covered character is removed entirely, so texts stay valid UTF-8. Texts without repeated passages,
    including empty and null ones, are unchanged.
    """
    without_text = F.struct("*").withField("text", F.lit("")).alias("row")
    with_spans = find_repeated_passages(
        docs.select("doc_id", "text", without_text), width
    )
    has_spans = F.size("spans") > 0
    cleaned = _extract_outside_spans(
        lambda part: part.decode(errors="ignore").encode()
    ).cast("string")
    result = with_spans.select(
        "row",
        has_spans.alias("cut"),
        F.when(has_spans, cleaned).otherwise(F.col("text")).alias("text"),
    )
    restored = F.col("row").withField("text", F.col("text"))
    return (
        result.filter("NOT cut OR text != ''")
        .select(restored.alias("row"))
        .select("row.*")
    )


def remaining_bytes() -> Column:
    """Return the bytes of ``text`` that are not covered by its ``spans``."""
    return F.when(F.size("spans") > 0, _extract_outside_spans(bytes)).otherwise(
        to_utf8_bytes()
    )


@dataclass(frozen=True)
class _SuffixSort:
    """The two distributed sort passes. Both take documents whose ``spans`` cover the windows still to be sorted."""

    width: int
    buckets: int
    fan_out: int

    def shared_anchors(
        self, docs: DataFrame, hot_threshold: float
    ) -> tuple[DataFrame, np.ndarray]:
        """Return each document's spans with a non-unique anchor, and the digits with over ``hot_threshold`` windows."""
        exchange = Exchange(
            _ANCHOR_DTYPE, "digit", self.buckets, _aggregate_anchors, self.fan_out
        )

        def emit_anchors(batches: ArrowBatches) -> ArrowBatches:
            runs = self._runs(batches, _ANCHOR_DTYPE)
            return exchange.send(
                _with_window_counts(records, self._windows(records))
                for records, _, _ in runs
            )

        def reduce_anchors(records: Records) -> ArrowBatches:
            anchor_totals, shared_spans = _aggregate_anchors(records)
            for parcels in self._returns.send([cast_spans(shared_spans, SPAN_DTYPE)]):
                yield _to_output_batch(
                    parcels.columns, [pa.nulls(len(parcels), pa.int64())] * 2
                )
            hot = anchor_totals[
                anchor_totals["windows"] > max(hot_threshold, self.width)
            ]
            counts = [hot[name].astype(np.int64) for name in ("digit", "windows")]
            yield _to_output_batch(
                [pa.nulls(len(hot), pa.int64()), pa.nulls(len(hot), pa.binary())],
                counts,
            )

        parcels = map_text_batches(docs, emit_anchors, PARCEL_SCHEMA)
        reduced = exchange.receive(
            parcels, reduce_anchors, f"{PARCEL_SCHEMA}, digit long, windows long"
        )
        result = materialize(reduced)
        # Free disk space for the next pass. Spark would otherwise keep the shuffle files until garbage collection.
        reduced.rdd.cleanShuffleDependencies()
        top_anchors = (
            result.filter("digit IS NOT NULL")
            .orderBy(F.desc("windows"), "digit")
            .limit(_MAX_HOT_ANCHORS)
        )
        hot_digits = np.sort(
            top_anchors.select("digit").toArrow()["digit"].to_numpy().astype(np.uint64)
        )
        return (
            self._by_document(
                result.filter("digit IS NULL").select("bucket", "parcel")
            ),
            hot_digits,
        )

    def repeated_windows(self, docs: DataFrame, hot_digits: np.ndarray) -> DataFrame:
        """Return each document's spans of windows that also occur in a document with a smaller id."""
        exchange = Exchange(
            self._piece, "digit", self.buckets, self._thin_out_crowds, self.fan_out
        )

        def iter_text_runs(batches: ArrowBatches) -> Iterator[Records]:
            for records, data, positions in self._runs(batches, self._piece):
                records["state"] = np.where(
                    find_sorted(hot_digits, records["digit"]) >= 0, _CROWDED, _PLAIN
                )
                yield _filled(records, data, positions)

        def find_repeats(records: Records) -> Iterator[Records]:
            yield cast_spans(records[records["state"] == _REPEATED], SPAN_DTYPE)
            order = _argsort_by_digit(records, records["state"] != _REPEATED)
            bounds = find_group_offsets(records["digit"][order])
            for groups in iter_chunk_slices(
                np.add.reduceat(self._windows(records)[order], bounds[:-1]),
                _WINDOWS_PER_BATCH,
            ):
                duplicates, remaining = _split_duplicate_runs(
                    records.take(order[bounds[groups.start] : bounds[groups.stop]])
                )
                yield duplicates
                yield self._sorted(_filter_multi_document_groups(remaining))[0]

        parcels = map_text_batches(
            docs, lambda batches: exchange.send(iter_text_runs(batches)), PARCEL_SCHEMA
        )
        return self._by_document(
            exchange.receive(
                parcels,
                lambda runs: self._returns.send(find_repeats(runs)),
                PARCEL_SCHEMA,
            )
        )

    @property
    def _piece(self) -> np.dtype:
        """The record dtype for a run of windows, including its text bytes."""
        text_field = ("text", "u1", self.width + max_run_length(self.width) - 1)
        return np.dtype(
            [*SPAN_DTYPE.descr, ("digit", "<u8"), ("state", "u1"), text_field]
        )

    @property
    def _returns(self) -> Exchange:
        return Exchange(
            SPAN_DTYPE,
            "doc_id",
            self.buckets,
            lambda spans: [merge_spans(spans)],
            self.fan_out,
        )

    def _by_document(self, parcels: DataFrame) -> DataFrame:
        return self._returns.receive(parcels, spans_by_document, DOCUMENT_SPANS_SCHEMA)

    def _windows(self, spans: Records) -> np.ndarray:
        return spans["length"].astype(np.int64) - self.width + 1

    def _runs(
        self, batches: ArrowBatches, dtype: np.dtype
    ) -> Iterator[tuple[Records, bytes, np.ndarray]]:
        """Yield, for each chunk, one record per run of windows, the text buffer, and the runs' positions in it."""
        for batch in batches:
            for spans, texts in iter_span_chunks(batch, self.width):
                text_ids, positions, window_counts, digits = find_anchor_runs(
                    texts, self.width
                )
                records = cast_spans(
                    spans.take(text_ids),
                    dtype,
                    length=window_counts + self.width - 1,
                    digit=digits,
                )
                records["start"] += positions - texts.bounds[text_ids]
                yield records, texts.data, positions

    def _sorted(self, runs: Records) -> tuple[Records, np.ndarray, np.ndarray]:
        """Given runs sorted by digit, return the repeated spans, and the run index and offset of all other windows."""
        counts = self._windows(runs)
        run_ids = counts_to_group_ids(counts)
        offsets = ranges(0, counts)
        groups = counts_to_group_ids(np.diff(find_group_offsets(runs["digit"])))
        data = runs["text"].tobytes() + PADDING
        positions = run_ids * runs["text"].shape[1] + offsets
        is_repeated = find_repeated_windows(
            data, positions, groups[run_ids], runs["doc_id"][run_ids], self.width
        )

        bounds = find_group_offsets(run_ids, is_repeated)
        first_windows, window_counts = (
            values[is_repeated[bounds[:-1]]]
            for values in (bounds[:-1], np.diff(bounds))
        )
        spans = cast_spans(
            runs.take(run_ids[first_windows]),
            SPAN_DTYPE,
            length=window_counts + self.width - 1,
        )
        spans["start"] += offsets[first_windows]
        return spans, run_ids[~is_repeated], offsets[~is_repeated]

    def _thin_out_crowds(self, runs: Records) -> Iterator[Records]:
        yield runs.take(np.flatnonzero(runs["state"] != _CROWDED))
        order = _argsort_by_digit(runs, runs["state"] == _CROWDED)
        for chunk in iter_chunk_slices(self._windows(runs)[order], _WINDOWS_PER_BATCH):
            duplicates, remaining = _split_duplicate_runs(runs.take(order[chunk]))
            repeats, run_ids, offsets = self._sorted(remaining)
            repeats = merge_spans(concat_records([duplicates, repeats]))
            yield cast_spans(
                repeats,
                self._piece,
                state=_REPEATED,
                digit=repeats["variant"] + repeats["doc_id"],
            )

            data = remaining["text"].tobytes() + PADDING
            positions = run_ids * remaining["text"].shape[1] + offsets
            digits = hash_digit(data, positions, self.width)
            earliest = cast_spans(
                remaining.take(run_ids),
                self._piece,
                length=self.width,
                state=_CROWDED,
                digit=digits,
            )
            earliest["start"] += offsets
            yield _filled(earliest, data, positions)


def _aggregate_anchors(records: Records) -> tuple[Records, Records]:
    """Return one record per digit with its total window count, and the spans of digits that occur more than once."""
    order = np.flatnonzero(records["windows"])
    order = order[np.argsort(records["digit"][order])]
    bounds = find_group_offsets(records["digit"][order])
    first_records = records.take(order[bounds[:-1]])
    totals = np.add.reduceat(records["windows"][order].astype(np.int64), bounds[:-1])

    duplicate_indices = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
    shared = merge_spans(
        records.take(
            np.sort(
                np.concatenate(
                    [duplicate_indices, np.flatnonzero(records["windows"] == 0)]
                )
            )
        )
    )
    return _with_window_counts(first_records, totals), cast_spans(
        shared, _ANCHOR_DTYPE, digit=shared["variant"] + shared["doc_id"]
    )


def _argsort_by_digit(runs: Records, mask: np.ndarray) -> np.ndarray:
    indices = np.flatnonzero(mask)
    return indices[
        np.argsort(
            runs["digit"][indices] << 16 | runs["length"][indices].astype(np.uint16),
            kind="stable",
        )
    ]


def _split_duplicate_runs(runs: Records) -> tuple[Records, Records]:
    """Return the spans of runs that duplicate an earlier run, which need no per-window sort, and the remaining runs."""
    text_width = runs["text"].shape[1]
    groups = counts_to_group_ids(
        np.diff(find_group_offsets(runs["digit"], runs["length"]))
    )
    data = runs["text"].tobytes() + PADDING
    positions = text_width * np.arange(len(runs))
    is_duplicate = find_repeated_windows(
        data, positions, groups, runs["doc_id"], text_width
    )
    return cast_spans(runs.compress(is_duplicate), SPAN_DTYPE), runs.compress(
        ~is_duplicate
    )


def _filter_multi_document_groups(runs: Records) -> Records:
    bounds = find_group_offsets(runs["digit"])
    doc_ids = runs["doc_id"]
    has_multiple_docs = np.minimum.reduceat(doc_ids, bounds[:-1]) < np.maximum.reduceat(
        doc_ids, bounds[:-1]
    )
    return runs.compress(np.repeat(has_multiple_docs, np.diff(bounds)))


def _with_window_counts(records: Records, window_counts: np.ndarray) -> Records:
    records["windows"] = np.minimum(window_counts, np.iinfo(np.uint32).max)
    return records


def _filled(runs: Records, data: bytes, positions: np.ndarray) -> Records:
    text_width = runs["text"].shape[1]
    text = sliding_window_view(
        np.frombuffer(data + bytes(text_width), np.uint8), text_width
    )[positions]
    runs["text"] = text * (
        np.arange(text_width, dtype=np.int32) < runs["length"][:, None]
    )
    return runs


def _to_output_batch(
    parcel_columns: list[pa.Array], count_columns: list[pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(
        [*parcel_columns, *count_columns], ["bucket", "parcel", "digit", "windows"]
    )


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    # Sort for determinism, so a retried task combines the same records and emits the same parcels.
    text = F.when(F.isnotnull("spans"), to_utf8_bytes()).alias("text")
    return docs.sortWithinPartitions(*_DOCUMENT_KEY).select(
        *_DOCUMENT_KEY, "spans", text
    )


def _extract_outside_spans(transform: Callable[[bytes], bytes]) -> Column:
    """Concatenate the segments outside the spans, applying ``transform`` to each. Texts without spans stay in the JVM."""

    def remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        starts = [0, *(span["start"] + span["length"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        return b"".join(
            transform(text[start:stop]) for start, stop in zip(starts, stops)
        )

    def process_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for chunk in iter_text_slices(texts):
                yield pa.array(
                    map(
                        remove_spans, texts[chunk].to_pylist(), spans[chunk].to_pylist()
                    ),
                    pa.binary(),
                )

    return F.arrow_udf(process_batches, "binary")(
        to_utf8_bytes(F.when(F.size("spans") > 0, F.col("text"))), "spans"
    )
