import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import reports
from aislewise.llm.arrays import counts_to_offsets
from aislewise.llm.automaton import TokenAutomaton
from aislewise.llm.bpe import BytePairCodec, decode, encode
from aislewise.llm.inputs import PACKING_TOKENIZER, WORD_TOKENIZER, load_tokenizer

# Fragments that exercise word-boundary edge cases in pre-tokenization.
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r'.,|<>1aAsé×ßİΣ中😀\x00\x1c\x85\xa0\u0301\u0338\u2003\u3000",
    "the",
    "'ll",
    "'S",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, WORD_TOKENIZER])
def both(request, library_tokenizer):
    return load_tokenizer(request.param), library_tokenizer(request.param)


def apply_merges_sequentially(tokens, merges):
    for left, right, merged in merges:
        result = []
        for token in tokens:
            result[-1:] = (
                [merged]
                if [*result[-1:], token] == [left, right]
                else [*result[-1:], token]
            )
        tokens = result
    return tokens


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 99)), max_size=14),
    st.lists(
        st.lists(st.integers(0, 1), min_size=1, max_size=25), min_size=1, max_size=5
    ),
    st.sampled_from([1, 6, 16]),
)
def test_automaton_matches_sequential_merges(merge_pairs, words, num_copies):
    # Cover both code paths: small batches are encoded word by word, and large batches are vectorized.
    words = words * num_copies
    merges = [
        (left % token, right % token, token)
        for token, (left, right) in enumerate(merge_pairs, start=2)
    ]
    automaton = TokenAutomaton({0: 0, 1: 1}, merges)
    tokens, offsets = automaton.encode(
        np.concatenate(words), counts_to_offsets(list(map(len, words)))
    )
    assert [part.tolist() for part in np.split(tokens, offsets[1:-1])] == [
        apply_merges_sequentially(w, merges) for w in words
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join)
        | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_reference(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode_batch(pa.array(texts))
    assert ids.to_pylist() == expected
    assert codec.decode_batch(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_long_word_encoding_matches_reference(both):
    (codec, reference), word = both, "".join(
        np.random.default_rng(0).choice(list("acgt"), 200_000)
    )
    assert codec.encode_batch(pa.array([word])).to_pylist() == [
        reference.encode(word, add_special_tokens=False).ids
    ]


def test_decoding_arbitrary_ids_matches_reference(both):
    codec, reference = both
    id_lists = [[158, 10**6, 5], [], [127, 102, 127]]
    expected = [reference.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert codec.decode_batch(pa.array([*id_lists, None, [None, -1]])).to_pylist() == [
        *expected,
        "",
        "",
    ]


def test_edge_case_rows_round_trip_through_spark(odd_docs, odd_rows, no_docs):
    codec = load_tokenizer(PACKING_TOKENIZER)
    rows = (
        odd_docs.withColumn("ids", encode(codec))
        .repartition(2)
        .select("text", decode(codec))
        .collect()
    )
    assert len(rows) == len(odd_rows) and all(
        decoded == (text or "") for text, decoded in rows
    )
    assert no_docs.select(encode(codec)).collect() == []


def test_rejects_unsupported_normalizer(library_tokenizer):
    spec = json.loads(library_tokenizer(WORD_TOKENIZER).to_str())
    with pytest.raises(ValueError, match="NFKD"):
        BytePairCodec(spec | {"normalizer": {"type": "NFKD"}})


def test_round_trip_report_matches_reference(
    spark, small_dir, sample_rows, library_tokenizer
):
    reference = library_tokenizer(WORD_TOKENIZER)
    expected = []
    for doc_id, text in sample_rows:
        ids = reference.encode(text, add_special_tokens=False).ids
        hash_inputs = [
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        ]
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(
        map(tuple, reports.token_round_trip(spark, small_dir).collect())
    ) == sorted(expected)
