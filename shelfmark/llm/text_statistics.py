"""Language-agnostic, document-level features for separating prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from shelfmark.llm.arrays import byte_view, parent_row_indices, row_sums
from shelfmark.llm.shingles import (
    distinct,
    marked_spans,
    shingle_hashes,
    span_hashes,
    word_spans,
)

# Character classes whose proportions are used as features. Non-ASCII characters are counted by their UTF-8 lead byte.
_CHARACTER_CLASSES = {
    "upper": string.ascii_uppercase.encode(),
    "lower": string.ascii_lowercase.encode(),
    "digit": string.digits.encode(),
    "space": string.whitespace.encode(),
    "stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "separator": b"|/\\",
    "symbol": b"#*$%&<>=@^_~{}[]",
    "wide": bytes(range(0xC0, 0x100)),
}
_UTF8_CONTINUATION_BYTES = slice(0x80, 0xC0)
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "characters",
    "words",
    "word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "stopped_line_share",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per text. Null text is treated as empty, and ratios with a zero denominator are 0."""
    data, offsets = byte_view(texts)
    histogram = np.bincount(
        parent_row_indices(np.diff(offsets)) * 256 + data, minlength=256 * len(texts)
    ).reshape(-1, 256)
    n_chars = np.diff(offsets) - histogram[:, _UTF8_CONTINUATION_BYTES].sum(axis=1)
    word_starts, word_lengths, word_offsets = word_spans(data, offsets)
    word_hashes = span_hashes(data, word_starts, word_lengths)
    n_words = np.diff(word_offsets)
    line_starts, line_lengths, line_offsets = marked_spans(data != ord("\n"), offsets)
    n_lines = np.diff(line_offsets)
    columns = [
        *(
            _ratio(histogram[:, list(codes)].sum(axis=1), n_chars)
            for codes in _CHARACTER_CLASSES.values()
        ),
        n_chars,
        n_words,
        _ratio(row_sums(word_lengths, word_offsets), n_words),
        _ratio(row_sums(word_lengths <= _SHORT_WORD, word_offsets), n_words),
        _ratio(row_sums(word_lengths >= _LONG_WORD, word_offsets), n_words),
        _distinct_ratio(word_hashes, word_offsets),
        _distinct_ratio(*shingle_hashes(word_hashes, word_offsets, 3)),
        _ratio(n_words, n_lines),
        _distinct_ratio(span_hashes(data, line_starts, line_lengths), line_offsets),
        _ratio(
            row_sums(data[line_starts + line_lengths - 1] == ord("."), line_offsets),
            n_lines,
        ),
    ]
    return np.column_stack(columns).astype(np.float32)


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _distinct_ratio(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _ratio(np.diff(distinct(values, offsets)[1]), np.diff(offsets))
