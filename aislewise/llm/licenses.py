"""License notice detection using a positional inverted index of each template's rarest words.

Each template is indexed by the highest-IDF words of its first key phrase, with their positions. Each indexed word in
a text is looked up in these postings to get candidate start positions. Where all of a template's postings give the
same start, its key phrases are verified word by word and its optional words are scored. Only mandatory words are
indexed, so the index produces no false negatives.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from aislewise.execution import ArrowBatches
from aislewise.llm.arrays import (
    TextBuffer,
    to_binary_array,
    counts_to_offsets,
    build_byte_lookup,
    to_list_array,
    ranges,
)
from aislewise.llm.documents import (
    map_text_batches,
    map_texts,
    to_utf8_bytes,
    iter_text_slices,
)
from aislewise.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)

POSTINGS_PER_TEMPLATE = 2

_IS_WORD_BYTE = build_byte_lookup(lambda byte: byte.isalnum() or not byte.isascii())
_SEPARATORS = bytes(value for value in range(256) if not _IS_WORD_BYTE[value])
_UNKNOWN_WORD_ID = -1
_SCAN_RESULT_TYPE = "struct<n_words: long, matches: array<struct<template: long, label: string, word: long, score: double>>>"


class _TokenizedTexts(NamedTuple):
    """A batch of texts as word ids in the license vocabulary, with the offsets that delimit each text."""

    numbers: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> _TokenizedTexts:
        words, offsets = _split_words(texts)
        return cls(
            pc.index_in(words, vocabulary).fill_null(_UNKNOWN_WORD_ID).to_numpy(),
            offsets,
        )

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, "right") - 1

    def hold(
        self, phrase: np.ndarray, positions: np.ndarray, distance: int, slack: int
    ) -> np.ndarray:
        """Return whether ``phrase`` starts ``distance`` +/- ``slack`` words after each position, in the same text."""
        text_indices = self.text_of(positions)[:, None, None]
        word_indices = (
            positions[:, None, None]
            + np.arange(distance - slack, distance + slack + 1)[:, None]
            + np.arange(len(phrase))
        )
        in_bounds = (word_indices >= self.bounds[text_indices]) & (
            word_indices < self.bounds[text_indices + 1]
        )
        return (
            (in_bounds & (self.numbers.take(word_indices, mode="clip") == phrase))
            .all(axis=2)
            .any(axis=1)
        )


class _TemplatePart(NamedTuple):
    """A key phrase or a single optional word, ``distance`` words from the start of its template's first key phrase."""

    words: np.ndarray
    distance: int
    mandatory: bool


class LicenseIndex:
    """An inverted index of ``templates``, with IDF weights from all ``docs``. Its size depends only on the templates.

    Words outside a template's first key phrase may be shifted by up to ``slack`` positions either way. A match
    requires all key phrases and at least a ``min_score`` fraction of the total IDF of the template's words.
    """

    def __init__(
        self,
        docs: DataFrame,
        templates: Sequence[LicenseTemplate] = (*BASE_PHRASES, *LICENSE_NOTICES),
        slack: int = 2,
        min_score: float = 0.5,
    ) -> None:
        self.templates = templates
        self.slack = slack
        self.min_score = min_score
        self._vocabulary = _split_words(
            pa.array([template.text for template in templates])
        )[0].unique()
        self._parts = [
            _parse_template(template, self._vocabulary) for template in templates
        ]
        self._idf = _compute_idf(docs, self._vocabulary)

        postings = []
        for template_id, parts in enumerate(self._parts):
            first_phrase = next(part.words for part in parts if part.mandatory)
            rarest_positions = np.argsort(-self._idf[first_phrase], kind="stable")[
                :POSTINGS_PER_TEMPLATE
            ]
            postings += [
                (first_phrase[position], template_id, position)
                for position in rarest_positions
            ]
        word_ids, self._posted_template, self._posted_position = np.array(
            sorted(postings)
        ).T
        self._postings_of = np.bincount(word_ids, minlength=len(self._vocabulary) + 1)

    def scan(self, text: Column | str = "text") -> Column:
        """Return a struct of each text's ``n_words`` and its license ``matches``, ordered by position.

        Each match has a ``template`` index and ``label``, the zero-based ``word`` position of the first key phrase,
        and a ``score`` of at most 1. Words are runs of ASCII letters, digits and any non-ASCII characters; matching
        is case-insensitive for ASCII letters. Null or empty text has no words and no matches.
        """
        return map_texts(self._scan_batch, _SCAN_RESULT_TYPE, text)

    def _scan_batch(self, texts: pa.Array) -> pa.Array:
        tokenized = _TokenizedTexts.of(texts, self._vocabulary)
        positions, template_ids = self._agreeing_postings(tokenized)
        scores = np.zeros(len(positions))
        for template_id in np.unique(template_ids):
            scores[template_ids == template_id] = self._verified_score(
                tokenized,
                self._parts[template_id],
                positions[template_ids == template_id],
            )

        is_match = (scores > 0) & (scores >= self.min_score)
        positions = positions[is_match]
        template_ids = template_ids[is_match]
        labels = pa.array([template.label for template in self.templates]).take(
            template_ids
        )
        fields = [
            template_ids,
            labels,
            positions - tokenized.bounds[tokenized.text_of(positions)],
            scores[is_match],
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["template", "label", "word", "score"]
        )
        result_fields = [
            np.diff(tokenized.bounds),
            to_list_array(matches, np.searchsorted(positions, tokenized.bounds)),
        ]
        return pa.StructArray.from_arrays(result_fields, ["n_words", "matches"])

    def _agreeing_postings(
        self, tokenized: _TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray]:
        hit_positions = np.flatnonzero(self._postings_of[tokenized.numbers])
        posting_counts = self._postings_of[tokenized.numbers[hit_positions]]
        postings = ranges(
            counts_to_offsets(self._postings_of)[tokenized.numbers[hit_positions]],
            posting_counts,
        )
        starts = (
            np.repeat(hit_positions, posting_counts) - self._posted_position[postings]
        )
        candidate_keys, hit_counts = np.unique(
            starts * len(self.templates) + self._posted_template[postings],
            return_counts=True,
        )
        positions, template_ids = np.divmod(candidate_keys, len(self.templates))
        has_all_postings = (
            hit_counts == np.bincount(self._posted_template)[template_ids]
        ) & (positions >= 0)
        return positions[has_all_postings], template_ids[has_all_postings]

    def _verified_score(
        self,
        tokenized: _TokenizedTexts,
        parts: Sequence[_TemplatePart],
        positions: np.ndarray,
    ) -> np.ndarray:
        matched = np.array(
            [
                tokenized.hold(
                    phrase, positions, distance, self.slack if distance else 0
                )
                for phrase, distance, _ in parts
            ]
        )
        weights = np.array([self._idf[part.words].sum() for part in parts])
        return (1 - weights @ ~matched / weights.sum()) * matched[
            [part.mandatory for part in parts]
        ].all(axis=0)


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    texts = TextBuffer.of(texts)
    _, lengths, offsets = texts.runs(texts.translated(_IS_WORD_BYTE))
    return (
        to_binary_array(
            texts.data.translate(None, _SEPARATORS).lower(), counts_to_offsets(lengths)
        ),
        offsets,
    )


def _parse_template(
    template: LicenseTemplate, vocabulary: pa.Array
) -> list[_TemplatePart]:
    word_ids, offsets = _TokenizedTexts.of(
        pa.array(re.split(r"\{(.*?)\}", template.text)), vocabulary
    )
    if len(offsets) < 4 or offsets[1] == offsets[2]:
        raise ValueError(f"A template needs a key phrase in braces: {template.text}")
    parts = []
    for section, (start, stop) in enumerate(zip(offsets, offsets[1:])):
        if section % 2:
            parts.append(_TemplatePart(word_ids[start:stop], start - offsets[1], True))
        else:
            parts += [
                _TemplatePart(word_ids[i : i + 1], i - offsets[1], False)
                for i in range(start, stop)
            ]
    return parts


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    vocab_size = len(vocabulary)

    def iter_doc_frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
        for chunk_slice in iter_text_slices(texts):
            tokenized = _TokenizedTexts.of(texts[chunk_slice], vocabulary)
            known = np.flatnonzero(tokenized.numbers != _UNKNOWN_WORD_ID)
            counts = np.bincount(
                np.unique(
                    tokenized.text_of(known) * vocab_size + tokenized.numbers[known]
                )
                % vocab_size,
                minlength=vocab_size,
            )
            yield np.append(counts, len(tokenized.bounds) - 1)

    def sum_doc_frequencies(batches: ArrowBatches) -> ArrowBatches:
        totals = sum(
            (counts for batch in batches for counts in iter_doc_frequencies(batch[0])),
            np.zeros(vocab_size + 1, np.int64),
        )
        yield pa.record_batch({"word": np.arange(vocab_size + 1), "documents": totals})

    # The extra entry after the last word holds the total document count.
    partial_counts = map_text_batches(
        docs.select(to_utf8_bytes().alias("text")),
        sum_doc_frequencies,
        "word long, documents long",
    )
    doc_frequencies = np.zeros(vocab_size + 1)
    for word_id, total in partial_counts.groupBy("word").sum("documents").collect():
        doc_frequencies[word_id] = total
    return 1 + np.log((1 + doc_frequencies[-1]) / (1 + doc_frequencies[:-1]))
