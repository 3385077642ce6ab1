"""Tokenize documents and split long ones into pieces of bounded length."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shelfmark.llm.arrays import (
    binary_array,
    byte_view,
    lengths_to_offsets,
    parent_row_indices,
    concat_ranges,
    row_sums,
    text_chunks,
)

SEQUENCE_TOKENS = 2048
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_CACHE_BYTES = 2**26
_BYTES_PER_ENTRY = 150
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_MULTIBYTE_SPACE_MARKERS = (0x80, 0x81, 0x9A, 0xC2)
# Punctuation that is split from the preceding letter, unless it is part of a special token.
_PUNCTUATION = '.,;:!?)"#$%&*'
# An optional space followed by Latin-1, Greek or Cyrillic letters, which a byte-level pre-tokenizer does not split.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿΑ-ΡΣ-ωЀ-џ]+")
# A byte-level vocabulary maps bytes with no visible Latin-1 character to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    code for code in range(256) if code == ord(" ") or not chr(code).isprintable()
]
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(code) if code in _NON_PRINTABLE_BYTES else code
    )
    for code in range(256)
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the ``tokenizers`` JSON format, and the end-of-document token id.

    With ``literal_specials``, special token strings that appear in the input are encoded as ordinary text.
    """

    definition: str
    encodes_words_apart: bool
    end_id: int = 0
    literal_specials: bool = False

    @classmethod
    def load(cls, path: str | None = None, **options) -> "Vocabulary":
        """Load a tokenizer file, defaulting to the byte-level tokenizer in ``TOKENIZER_DIR``."""
        definition = Path(
            path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_VOCABULARY}"
        ).read_text("utf-8")
        return cls(
            definition, _encodes_words_independently(json.loads(definition)), **options
        )


@dataclass(frozen=True)
class Pieces:
    """A batch of document pieces, with each piece's token ids and its index and start position in the document."""

    doc_ids: pa.Array
    numbers: np.ndarray
    starts: np.ndarray
    ids: np.ndarray
    offsets: np.ndarray


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per word and produces the same output as the tokenizer.

    A byte-level tokenizer never merges a word with trailing whitespace, or a letter with trailing
    punctuation, so text can be split at those boundaries. Letter-only words skip pre-tokenization
    and go directly to the tokenizer's model. Other tokenizer types receive whole texts.
    """

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._end_id = vocabulary.end_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = vocabulary.literal_specials
        self._by_word = vocabulary.encodes_words_apart
        self._merge = self._tokenizer.model.tokenize
        self._remembered: dict[bytes, bytes] = {}
        self._remembered_bytes = 0
        self.dtype = np.dtype(
            "<u2"
            if max(self._tokenizer.get_vocab_size() - 1, self._end_id) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token ids followed by the end id, as a ragged array. Nulls are treated as empty."""
        data, offsets = byte_view(texts)
        is_boundary = (
            _word_boundaries(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._encode_words(np.asarray(words.dictionary).tolist())
        indices = np.asarray(words.indices)
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.dtype.itemsize
        )
        ids = np.frombuffer(b"".join(encoded), self.dtype)[
            concat_ranges(lengths_to_offsets(lengths)[indices], lengths[indices])
        ]
        token_counts = row_sums(
            lengths[indices], np.searchsorted(word_offsets, offsets)
        )
        return np.insert(
            ids, np.cumsum(token_counts), self._end_id
        ), lengths_to_offsets(token_counts + 1)

    def pieces(
        self, documents: Iterable[pa.RecordBatch], max_tokens: int
    ) -> Iterator[Pieces]:
        """Split documents into pieces of ``max_tokens`` tokens. Only a document's first piece may be shorter."""
        for chunk in text_chunks(documents, "text"):
            ids, offsets = self.encode(chunk["text"])
            lengths = np.diff(offsets)
            piece_counts = -(-lengths // max_tokens)
            rows = parent_row_indices(piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            starts = np.maximum(
                lengths[rows] - (piece_counts[rows] - piece_indices) * max_tokens, 0
            )
            yield Pieces(
                chunk["doc_id"].take(rows),
                piece_indices,
                starts,
                ids,
                np.append(offsets[rows] + starts, len(ids)),
            )

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        return [self._remembered.get(word) or self._encode_word(word) for word in words]

    def _encode_word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if self._by_word and _PLAIN_WORD.fullmatch(text):
            ids = [
                token.id
                for token in self._merge(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        packed = self._remembered[word] = array(self.dtype.char, ids).tobytes()
        self._remembered_bytes += len(word) + len(packed) + _BYTES_PER_ENTRY
        return packed


def _encodes_words_independently(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    has_spanning_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or re.search(rf"[\s{re.escape(_PUNCTUATION)}]|^\w|\w$", token["content"])
        for token in definition.get("added_tokens", [])
    )
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or definition.get("normalizer")
            or has_spanning_tokens
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where a byte-level tokenizer is guaranteed to start a new token."""
    prev2, prev1 = np.roll(data, 2), np.roll(data, 1)
    after_word = (prev1 > ord(" ")) & (
        (prev1 < 0x80) | ~_is_in(prev2, _MULTIBYTE_SPACE_MARKERS)
    )
    # UTF-8 characters with lead byte 0xC3 are letters, except for the symbols × and ÷.
    after_letter = ((prev1 | 0x20) - np.uint8(ord("a")) < 26) | (prev2 == 0xC3) & (
        (prev1 | 0x20) != 0xB7
    )
    return np.append(
        after_word & _is_in(data, b" \n")
        | after_letter & _is_in(data, _PUNCTUATION.encode()),
        True,
    )


def _is_in(data: np.ndarray, codes: Iterable[int]) -> np.ndarray:
    return reduce(np.logical_or, (data == code for code in codes))
