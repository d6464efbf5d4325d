import hashlib
import operator
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm.exact import drop_exact_duplicates, find_exact_duplicate_groups
from aislewise.llm.patricia import PatriciaTrie
from tests.llm.brute_force import utf8
from tests.llm.corpora import collect_row_counts


def expected_groups(rows, select_id):
    for doc_id, text in rows:
        ids = [
            other_id for other_id, other_text in rows if utf8(other_text) == utf8(text)
        ]
        keep_id = select_id(
            (other_id for other_id in ids if other_id is not None), default=None
        )
        yield doc_id, keep_id, len(ids), hashlib.sha256(utf8(text)).hexdigest()


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00", max_size=6).map(str.encode), min_size=1, max_size=60),
    st.integers(0, 20_000),
)
def test_trie_never_partially_spills_a_key(texts, budget):
    trie = PatriciaTrie(operator.add)
    spilled = Counter()
    for text in texts:
        spilled.update(dict(trie.spill(budget)) if trie.insert(text, 1) else [text])
    in_memory = Counter(dict(trie.items()))
    assert (
        in_memory
        and in_memory + spilled == Counter(texts)
        and not in_memory.keys() & spilled.keys()
    )


@pytest.mark.parametrize(
    ("keep", "best", "trie_bytes"),
    [("largest", max, 1 << 26), ("smallest", min, 8_000)],
)
def test_duplicate_groups_match_brute_force_with_and_without_spills(
    odd_docs, odd_rows, keep, best, trie_bytes
):
    rows = find_exact_duplicate_groups(odd_docs, keep, trie_bytes).collect()
    expected = Counter(expected_groups(odd_rows, best))
    assert (
        Counter(
            (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in rows
        )
        == expected
    )
    expected_kept = Counter({(keep_id, digest) for _, keep_id, _, digest in expected})
    assert (
        Counter((row.doc_id, row.text_sha256) for row in rows if row.kept)
        == expected_kept
    )


def test_keeps_one_row_per_text_and_preserves_columns(odd_docs, odd_rows, either_join):
    deduplicated = drop_exact_duplicates(odd_docs, "largest")
    expected = {
        row
        for row, (doc_id, keep_id, _, _) in zip(
            odd_rows, expected_groups(odd_rows, max)
        )
        if doc_id == keep_id
    }
    assert deduplicated.dtypes == odd_docs.dtypes
    assert collect_row_counts(deduplicated, "doc_id", "text", "text_hash") == Counter(
        (*row, "mine") for row in expected
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_exact_duplicate_groups(no_docs).collect() == []
