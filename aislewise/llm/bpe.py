"""Byte-pair encoding and decoding with a tokenization automaton, matching the output of the ``tokenizers`` library.

The automaton is compiled once and shipped to the executors; its size depends only on the vocabulary. Encoding and
decoding are row-wise operations, so they need no shuffle and do not depend on document ids.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    to_list_array,
    iter_chunk_slices,
)
from aislewise.llm.automaton import WORD_END, TokenAutomaton
from aislewise.llm.documents import map_texts
from aislewise.llm.pretokenizer import Pretokenizer, token_bytes

# Bytes of text per encoding batch. Each distinct word in a batch is encoded only once.
ENCODE_CHUNK_BYTES = 5 << 20
_SYMBOLS_PER_BATCH = 1 << 18
_TOKENS_PER_BATCH = 1 << 20


class BytePairCodec:
    """A byte-level BPE tokenizer with an optional end-of-word suffix.

    Truncation, padding and templates are not applied. Text matching a special token is encoded as that token.
    An unsupported tokenizer spec raises ``ValueError``.
    """

    def __init__(self, spec: Mapping[str, Any]) -> None:
        model = spec["model"]
        decoder = (spec["decoder"] or {}).get("type")
        unsupported_options = [
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        if (
            model["type"] != "BPE"
            or any(unsupported_options)
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError("Only plain byte-level BPE tokenizers are supported.")
        self._pretokenizer = Pretokenizer(spec)

        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._word_end = WORD_END if suffix else 0
        byte_tokens = {
            token: token_id
            for token, token_id in vocabulary.items()
            if token[1:] in ("", suffix)
        }
        if len(byte_tokens) != 256 + self._word_end:
            raise ValueError("The vocabulary must have a token for every byte.")
        symbols = {
            token_id: token_bytes(token)[0] + WORD_END * (len(token) > 1)
            for token, token_id in byte_tokens.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self.automaton = TokenAutomaton(symbols, merges)

        # Without a decoder, the tokenizers library joins the raw token strings with spaces.
        to_bytes, self._separator = (
            (token_bytes, b"") if decoder else (str.encode, b" ")
        )
        labels = {
            token_id: to_bytes(token)
            for token, token_id in (vocabulary | self._pretokenizer.specials).items()
        }
        self._labels = pa.array(
            [labels.get(token_id) for token_id in range(max(labels) + 1)], pa.binary()
        )

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Compile a ``tokenizer.json`` file. The file only needs to be accessible from the driver."""
        return cls(json.loads(Path(path).read_text("utf-8")))

    def encode_batch(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Invalid UTF-8 bytes are treated as U+FFFD."""
        texts = TextBuffer.of(texts)
        chunk_offsets = self._pretokenizer.cuts(texts)
        chunks = to_binary_array(texts.data, chunk_offsets).dictionary_encode()
        tokens = self._encode_chunks(chunks.dictionary).take(chunks.indices)
        return _concat_lists(tokens, np.searchsorted(chunk_offsets, texts.bounds))

    def decode_batch(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids by joining their labels. Null and unknown ids are skipped."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._labels)))
        )
        unknown = np.flatnonzero(labels.is_null().to_numpy(zero_copy_only=False))
        offsets = counts_to_offsets(_list_lengths(ids))
        texts = pc.binary_join(
            to_list_array(labels.drop_null(), offsets - unknown.searchsorted(offsets)),
            self._separator,
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        is_plain, plain_words = self._pretokenizer.plain_words(chunks)
        other_chunks = [
            chunk.decode(errors="replace")
            for chunk in chunks.filter(pa.array(~is_plain)).to_pylist()
        ]
        chunk_words = [self._pretokenizer.words(chunk) for chunk in other_chunks]

        special_ids = list(self._pretokenizer.specials.values())
        word_to_index = {token_id: index for index, token_id in enumerate(special_ids)}
        indices = [
            word_to_index.setdefault(word, len(word_to_index))
            for words in chunk_words
            for word in words
        ]
        words = pa.array(list(word_to_index)[len(special_ids) :], pa.large_binary())
        special_tokens = pa.array(
            [[token_id] for token_id in special_ids], pa.list_(pa.int32())
        )
        tokens = pa.concat_arrays([special_tokens, *self._encode_words(words)]).take(
            pa.array(indices, pa.int64())
        )

        encoded = pa.concat_arrays(
            [
                _concat_lists(tokens, counts_to_offsets(list(map(len, chunk_words)))),
                *self._encode_words(plain_words),
            ]
        )
        return encoded.take(
            np.where(
                is_plain, len(other_chunks) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )

    def _encode_words(self, words: pa.Array) -> Iterator[pa.ListArray]:
        for chunk_slice in iter_chunk_slices(
            pc.binary_length(words).to_numpy(), _SYMBOLS_PER_BATCH
        ):
            data, offsets = TextBuffer.of(words[chunk_slice])
            symbols = np.frombuffer(data, np.uint8, offsets[-1]).astype(np.int16)
            symbols[offsets[1:] - 1] += self._word_end
            yield to_list_array(*self.automaton.encode(symbols, offsets))


def encode(codec: BytePairCodec, text: Column | str = "text") -> Column:
    """Encode a text column as arrays of token ids. Null or empty text yields an empty array."""
    return map_texts(codec.encode_batch, "array<int>", text, ENCODE_CHUNK_BYTES)


def decode(codec: BytePairCodec, ids: Column | str = "ids") -> Column:
    """Decode arrays of token ids to text, including special tokens. A null or empty array yields an empty string."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for chunk_slice in iter_chunk_slices(
                _list_lengths(id_lists), _TOKENS_PER_BATCH
            ):
                yield codec.decode_batch(id_lists[chunk_slice])

    return F.arrow_udf(run, "string")(ids)


def round_trip(codec: BytePairCodec, text: Column | str = "text") -> Column:
    """Return a struct of each text's token ``ids`` and their ``decoded`` text, to show where tokenization is lossy."""

    def kernel(texts: pa.Array) -> pa.Array:
        ids = codec.encode_batch(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.decode_batch(ids)], ["ids", "decoded"]
        )

    return map_texts(
        kernel, "struct<ids: array<int>, decoded: string>", text, ENCODE_CHUNK_BYTES
    )


def _concat_lists(lists: pa.ListArray, group_offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return to_list_array(lists.values, lists.offsets.to_numpy()[group_offsets])


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()
