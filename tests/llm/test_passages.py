import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import parcels, reports
from aislewise.llm.arrays import TextBuffer, ranges
from aislewise.llm.passages import remove_repeated_passages, find_repeated_passages
from aislewise.llm.spans import SPAN_DTYPE, merge_spans
from aislewise.llm.suffix_sort import (
    find_anchor_runs,
    max_run_length,
    find_repeated_windows,
)
from tests.llm.brute_force import between, find_repeated_spans, utf8
from tests.llm.corpora import collect_row_counts, documents


def assert_spans(spans_df, rows, width):
    actual = Counter(
        (row.doc_id, row.text, tuple(map(tuple, row.spans)))
        for row in spans_df.collect()
    )
    assert actual == Counter(
        (*row, spans) for row, spans in zip(rows, find_repeated_spans(rows, width))
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", min_size=20, max_size=60), min_size=1, max_size=6),
    st.integers(1, 20),
)
def test_suffix_sort_flags_exactly_the_windows_seen_in_earlier_texts(contents, width):
    texts = TextBuffer.of(pa.array(contents))
    runs = find_anchor_runs(texts, width)
    positions = ranges(runs.position, runs.windows)
    text_ids = np.repeat(runs.text, runs.windows)
    assert np.array_equal(
        positions, ranges(texts.bounds[:-1], np.diff(texts.bounds) - width + 1)
    )
    assert runs.windows.max() <= max_run_length(width)

    groups = np.unique(np.repeat(runs.digit, runs.windows), return_inverse=True)[1]
    windows = [
        texts.data[position : position + width].decode() for position in positions
    ]
    expected = [
        any(window in earlier for earlier in contents[:text_id])
        for window, text_id in zip(windows, text_ids)
    ]
    assert (
        find_repeated_windows(texts.data, positions, groups, text_ids, width).tolist()
        == expected
    )


def test_spans_merge_only_within_a_document():
    spans = np.array(
        [
            (2, 0, 8, 2),
            (1, 0, 5, 3),
            (1, 0, 0, 5),
            (1, 0, 1, 1),
            (1, 0, 9, 1),
            (1, 7, 9, 4),
        ],
        SPAN_DTYPE,
    )
    assert merge_spans(spans).tolist() == [
        (1, 0, 0, 8),
        (1, 0, 9, 1),
        (1, 7, 9, 4),
        (2, 0, 8, 2),
    ]


def test_exchange_combines_large_bucket_incrementally(monkeypatch):
    monkeypatch.setattr(parcels, "HELD_BYTES", 2 * SPAN_DTYPE.itemsize)
    exchange = parcels.Exchange(
        SPAN_DTYPE, "doc_id", 4, lambda spans: [merge_spans(spans)]
    )
    buffered = exchange._collect(
        exchange.send(np.array([(1, 0, start, 1)], SPAN_DTYPE) for start in range(500))
    )
    assert len(buffered) < 10 and merge_spans(buffered).tolist() == [(1, 0, 0, 500)]


@pytest.mark.parametrize(
    "layout",
    [{}, {"bucket_bytes": 20_000, "fan_out": 4}],
    ids=["usual", "relayed_and_crowded"],
)
def test_edge_case_rows_match_brute_force(odd_docs, odd_rows, layout):
    assert_spans(find_repeated_passages(odd_docs, **layout), odd_rows, 50)


def test_short_windows_over_two_letter_alphabet_match_brute_force(spark, either_join):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(120))))
        for doc_id in range(60)
    ]
    assert_spans(
        find_repeated_passages(documents(spark, rows), width=13, bucket_bytes=1_000),
        rows,
        13,
    )


def test_removal_preserves_character_boundaries_and_other_columns(spark):
    rows = [
        (1, "éabcdefé"),
        (2, "x©abcdefèy"),
        (3, "abcdef"),
        (4, None),
        (5, ""),
        (6, "zzzzzzzzzzzzzz"),
    ]
    docs = documents(spark, rows)
    deduplicated_df = remove_repeated_passages(docs, width=6)
    assert deduplicated_df.dtypes == docs.dtypes
    expected = [rows[0], (2, "xy"), *rows[3:]]
    assert collect_row_counts(
        deduplicated_df, "doc_id", "text", "spans", "others"
    ) == Counter((*row, "mine", "mine") for row in expected)


def test_empty_table_has_no_passages(no_docs):
    assert find_repeated_passages(no_docs).collect() == []


def test_report_matches_brute_force(spark, small_dir, sample_rows):
    expected = []
    for (doc_id, text), spans in zip(sample_rows, find_repeated_spans(sample_rows, 50)):
        size = len(utf8(text))
        remaining = b"".join(between(text, spans))
        expected.append(
            (
                doc_id,
                size,
                size - len(remaining),
                len(spans),
                hashlib.sha256(remaining).hexdigest(),
            )
        )
    assert sorted(
        map(tuple, reports.repeated_passage_removal(spark, small_dir).collect())
    ) == sorted(expected)
