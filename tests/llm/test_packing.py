import math
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import reports
from aislewise.llm.bin_plan import best_fit_decreasing, fix_dominant_sets, plan_bins
from aislewise.llm.inputs import PACKING_TOKENIZER, load_tokenizer
from aislewise.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests.llm.brute_force import best_fit_loads, min_bin_count


def get_bin_loads(patterns):
    return sorted(
        sum(Counter(items).elements()) for bins, items in patterns for _ in range(bins)
    )


def count_packed_sizes(patterns):
    return Counter(
        size
        for bins, items in patterns
        for size in list(Counter(items).elements()) * bins
    )


def expected_pieces(rows, tokenizer, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece_index, (start, stop) in enumerate(zip([0, *stops], stops)):
            yield doc_id, piece_index, start, stop - start, np.array(
                ids[start:stop], "<u4"
            ).tobytes()


def build_sequences(rows, capacity):
    rows = sorted(rows, key=lambda row: (row.sequence_id, row.offset))
    sequences = {
        sequence_id: list(pieces)
        for sequence_id, pieces in groupby(rows, key=lambda row: row.sequence_id)
    }
    for pieces in sequences.values():
        *offsets, total = accumulate((piece.length for piece in pieces), initial=0)
        assert [piece.offset for piece in pieces] == offsets and total <= capacity
    return sequences


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(4, 30), max_size=9))
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed, remaining = fix_dominant_sets(Counter(sizes), 30)
    assert (
        count_packed_sizes(fixed) + Counter(remaining) == Counter(sizes)
        and max(get_bin_loads(fixed), default=0) <= 30
    )
    assert len(get_bin_loads(fixed)) + min_bin_count(
        list(Counter(remaining).elements()), 30
    ) == min_bin_count(sizes, 30)


def test_reduction_fixes_singles_pairs_and_triples():
    fixed, remaining = fix_dominant_sets(
        {95: 2, 70: 3, 50: 1, 30: 4, 18: 1, 17: 7}, 100
    )
    assert fixed == [(2, {95: 1}), (3, {70: 1, 30: 1}), (1, {50: 1, 30: 1, 18: 1})]
    assert remaining == {17: 7}


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_on_counts_matches_per_item_best_fit(sizes):
    patterns = best_fit_decreasing(Counter(sizes), 20)
    assert get_bin_loads(patterns) == best_fit_loads(sizes, 20) and count_packed_sizes(
        patterns
    ) == Counter(sizes)


def test_plan_stays_small_for_billions_of_pieces():
    counts = {size: 10**10 // (size + 40) for size in range(1, 2049)}
    patterns = plan_bins(counts, 2048)
    assert sum(len(items) for _, items in patterns) < 20_000
    assert (
        sum(bins for bins, _ in patterns)
        < 1.02 * sum(size * count for size, count in counts.items()) / 2048
    )


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(
    odd_docs, odd_rows, no_docs, library_tokenizer
):
    codec = load_tokenizer(PACKING_TOKENIZER)
    packed = pack_pieces(tokenize_and_split(odd_docs, codec, 256, end_id=0), 256)
    rows = packed.collect()
    pieces = expected_pieces(odd_rows, library_tokenizer(PACKING_TOKENIZER), 256)
    assert Counter(row[:5] for row in rows) == Counter(pieces)
    expected = {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in build_sequences(rows, 256).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected
    assert pack_pieces(tokenize_and_split(no_docs, codec, 256, end_id=0), 256).isEmpty()
    with pytest.raises(ValueError, match="length"):
        pack_pieces(packed, 255)


def test_packing_report_uses_near_optimal_sequence_count(
    spark, small_dir, sample_rows, library_tokenizer
):
    rows = reports.packed_pieces(spark, small_dir).collect()
    pieces = expected_pieces(sample_rows, library_tokenizer(PACKING_TOKENIZER), 2048)
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    assert (
        len(build_sequences(rows, 2048))
        <= math.ceil(sum(row.length for row in rows) / 2048) + 1
    )
