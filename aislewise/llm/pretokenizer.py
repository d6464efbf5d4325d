"""Pre-tokenize texts into words for byte-pair encoding, exactly as specified by a tokenizer file."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aislewise.llm.arrays import TextBuffer, build_byte_lookup

# Byte-level vocabularies map printable bytes to themselves, and all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE_BYTES), start=0x100
    )
)

# Tokenizer steps for which chunking with ``Pretokenizer.cuts`` does not change the resulting words.
_SUPPORTED_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)

# Matches a single word of ASCII or Latin-1 letters, encoded as UTF-8.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"

_IS_LETTER = build_byte_lookup(bytes.isalpha)
_IS_VISIBLE_ASCII = build_byte_lookup(lambda byte: b"!" <= byte <= b"~")
# In UTF-8, every non-ASCII whitespace character starts with one of these four bytes.
_STARTS_NON_WHITESPACE = build_byte_lookup(
    lambda byte: byte > b" " and byte not in b"\xc2\xe1\xe2\xe3"
)


def token_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


class Pretokenizer:
    """Applies the special tokens, normalizer and pre-tokenizer defined in a tokenizer file.

    The ``tokenizers`` library's pre-tokenizer has the correct Unicode tables but is slow, so texts are first chunked
    at guaranteed word boundaries. Most chunks are plain words and take a fast path; the rest fall back to the library.
    """

    def __init__(self, spec: Mapping[str, Any]) -> None:
        for step in [*_steps(spec["normalizer"]), *_steps(spec["pre_tokenizer"])]:
            if not any(
                supported.items() <= step.items() for supported in _SUPPORTED_STEPS
            ):
                raise ValueError(f"Unsupported tokenizer step: {step}")
        for token in spec["added_tokens"]:
            options = [
                token[name]
                for name in ("single_word", "lstrip", "rstrip", "normalized")
            ]
            if any(options) or not re.fullmatch(r"[<\[][!-~]+", token["content"]):
                raise ValueError(f"Unsupported special token: {token}")

        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_pattern = (
            "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_specials = re.compile(f"({special_pattern})")
        special_bytes = "".join(self.specials).encode()
        self._ends_letters = build_byte_lookup(
            lambda byte: byte.isascii()
            and not byte.isalpha()
            and byte not in special_bytes
        )

        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(
            json.dumps({**spec, "model": empty_model, "added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        probe = self.words("a Ü.") if self._splitter else []
        if len(probe) != 3 or probe[1].lstrip() not in ("Ü".encode(), "ü".encode()):
            raise ValueError("The tokenizer must split texts into words of bytes.")
        self._drops_space = not probe[1].startswith(b" ")
        self._lowers = probe[1].endswith("ü".encode())

    def cuts(self, texts: TextBuffer) -> np.ndarray:
        """Return the boundaries of chunks that can be pre-tokenized independently without changing the result."""
        data = np.frombuffer(texts.data, np.uint8, texts.bounds[-1])
        is_letter = texts.translated(_IS_LETTER, bool)
        is_visible = texts.translated(_IS_VISIBLE_ASCII, bool)
        is_non_whitespace = texts.translated(_STARTS_NON_WHITESPACE, bool)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_non_whitespace[1:]
        is_boundary[1:-1] |= (
            is_letter[:-1] & texts.translated(self._ends_letters, bool)[1:]
        )
        is_boundary[2:-1] |= (
            is_visible[:-2] & (data[1:-1] == ord("\n")) & is_non_whitespace[2:]
        )
        is_boundary[texts.bounds] = True
        return np.flatnonzero(is_boundary)

    def plain_words(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Return a mask of the chunks that are a single word of ASCII or Latin-1 letters, and the normalized words."""
        is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN)
        words = chunks.filter(is_plain).cast(pa.large_string())
        words = pc.ascii_ltrim(words, " ") if self._drops_space else words
        words = pc.utf8_lower(words) if self._lowers else words
        return is_plain.to_numpy(zero_copy_only=False), words.cast(pa.large_binary())

    def words(self, chunk: str) -> list[bytes | int]:
        """Split an arbitrary chunk into words, replacing each special token with its id."""
        words = []
        for part in self._around_specials.split(chunk):
            if part in self.specials:
                words.append(self.specials[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    token_bytes(word)
                    for word, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return words


def _steps(step: Mapping[str, Any] | None) -> Iterator[Mapping[str, Any]]:
    if step and step["type"] == "Sequence":
        for substep in step.get("normalizers") or step.get("pretokenizers") or ():
            yield from _steps(substep)
    elif step:
        yield step
