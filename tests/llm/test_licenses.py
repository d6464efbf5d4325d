import re

import pytest

from aislewise.llm import reports
from aislewise.llm.inputs import DOCUMENTS
from aislewise.llm.license_templates import LicenseTemplate
from aislewise.llm.licenses import LicenseIndex
from tests.llm.brute_force import utf8
from tests.llm.corpora import documents
from tests.support.tables import write_tables

BASE_LICENSE_PHRASES = {
    b"cc by": "cc-by",
    b"general public license": "gpl",
    b"all rights reserved": "reserved",
}

# Synthetic license lines mapped to their expected labels.
EXPECTED_LICENSES_BY_LINE = {
    "Licensed under CC BY-NC 4.0.": "cc-by,cc-by-nc",
    "This work is licensed under the GNU General\nPublic  License, version 3.": "gpl,gpl-3.0",
    "Licensed under the Apache License 2.0; ALL RIGHTS RESERVED": "apache-2.0,reserved",
    "Licensed under the Apache License, Version 1.1": "",
    "// SPDX-License-Identifier: MIT": "mit",
    "cc cc_by cc by": "cc-by",
    "écc by, all rights reservedé, rights all reserved": "",
    "ends with all rights": "",
    "reserved at the start, and at the end cc": "",
    "by": "",
}


def base_mentions(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", utf8(text).lower())
    matches = [
        (position, label)
        for phrase, label in BASE_LICENSE_PHRASES.items()
        for position in range(len(words))
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    positions = [position for position, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        labels,
    )


def test_scan_finds_all_mentions_and_labels_notices(
    spark, tmp_path, sample_rows, odd_rows
):
    texts = [*EXPECTED_LICENSES_BY_LINE, *(text for _, text in sample_rows + odd_rows)]
    input_dir = write_tables(
        tmp_path,
        {DOCUMENTS: [{"doc_id": i, "text": text} for i, text in enumerate(texts)]},
    )
    result = sorted(reports.license_scan(spark, input_dir).collect())
    assert [row[1:6] for row in result] == list(map(base_mentions, texts))
    assert [row.labels for row in result[: len(EXPECTED_LICENSES_BY_LINE)]] == list(
        EXPECTED_LICENSES_BY_LINE.values()
    )
    assert all(
        0.5 <= row.score <= 1 if row.labels else row.score == 0 for row in result
    )


def test_scan_weights_rare_words_higher_and_requires_key_phrases(spark):
    texts = [
        "the rare open deed one",
        "rare open deed x one",
        "the x open deed one",
        "the rare open deed two",
    ]
    docs = documents(spark, list(enumerate([*texts, *["the"] * 20])))
    index = LicenseIndex(
        docs, [LicenseTemplate("deed", "the rare {open deed} {one}")], min_score=0.1
    )
    full_match, without_common, without_rare, without_key = (
        [(match.word, match.score) for match in scan.matches]
        for _, scan in sorted(docs.select("doc_id", index.scan()).collect())[:4]
    )
    assert full_match == [(2, 1.0)] and without_key == []
    assert 1 > without_common[0][1] > without_rare[0][1]


def test_handles_empty_input_and_rejects_template_without_key_phrase(no_docs):
    assert no_docs.select(LicenseIndex(no_docs).scan()).collect() == []
    with pytest.raises(ValueError, match="key phrase"):
        LicenseIndex(no_docs, [LicenseTemplate("vague", "free to use")])
