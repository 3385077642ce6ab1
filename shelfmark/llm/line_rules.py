"""Line-level quality filtering: remove non-prose lines, then reject documents that lose too many words."""

import re
import string
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame

from shelfmark.llm.arrays import to_python_strings
from shelfmark.llm.frames import transform_columns

SYMBOLS = "#*$%&|<>"
# Separators between menu items or breadcrumbs.
MENU_SEPARATORS = "|>»›·•"
# Labels of web page controls, matched against the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "learn more",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "share",
    "print",
    "search",
    "contact us",
    "about us",
)
# Phrases found in legal and technical notices.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "click here",
    "add to cart",
    "lorem ipsum",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")

# Sentence terminators: Latin (before whitespace or end of line), Chinese, Japanese, Arabic and Devanagari.
_SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*(?:\s|$)|[:;]$|[。！？؟।]""")
_REPEAT_WORDS = 5
_REPORT_SCHEMA = (
    "text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, n_words_removed long, "
    + ", ".join(f"n_{rule}_lines long" for rule in LINE_RULES)
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a line or document. Ratios are expressed as percentages."""

    least_words: int = 10
    most_repeated: int = 20
    most_removed: int = 30
    most_noise: int = 15
    longest_menu_entry: int = 4
    longest_notice: int = 30


def clean_lines(
    documents: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Remove failing lines from ``text``, and add quality metrics and a ``kept`` flag to each row.

    Metrics describe the input text. Words are split on ASCII whitespace, and ``word_chars`` counts their
    code points. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` counts words covered by a repeated 5-gram. ``base_failed`` is true if a document has
    too few words or too many repeated words. ``kept`` is true if it passes those checks and the fraction
    of words removed is within the threshold. The remaining counts report what the rules in
    :func:`first_failed_rule` removed.

    Rows are evaluated independently, regardless of id, and text is never truncated. Null or blank text
    has no words and fails; nulls are preserved. Other columns pass through unless an output column has
    the same name. Empty input returns an empty result.
    """

    def clean_batch(texts: pa.Array) -> list:
        cleaned, *metrics = zip(
            *(
                _build_quality_report(text, thresholds)
                for text in to_python_strings(texts)
            )
        )
        return [pa.array(cleaned, mask=texts.is_null()), *map(pa.array, metrics)]

    return transform_columns(documents, ["text"], _REPORT_SCHEMA, clean_batch)


def first_failed_rule(
    line: str, thresholds: QualityThresholds = QualityThresholds()
) -> str | None:
    """Return the first rule that a non-blank line fails, or ``None`` if it passes them all.

    ``navigation``: the line is a page control label, or three or more short items with separators.
    ``boilerplate``: the line is short and contains a boilerplate phrase.
    ``punctuation``: the line has no sentence terminator, or too many symbols and runs of ``!`` or ``?``.
    """
    line = line.strip()
    lower_line = line.lower()
    n_words = len(line.split())
    n_separators = sum(
        line.count(f" {separator} ")
        for separator in MENU_SEPARATORS
        if separator in line
    )
    is_menu = (
        n_separators >= 2
        and n_words - n_separators <= thresholds.longest_menu_entry * (n_separators + 1)
    )
    if is_menu or lower_line.strip(f" .…<«‹{MENU_SEPARATORS}") in NAVIGATION_LABELS:
        return "navigation"
    if n_words <= thresholds.longest_notice and any(
        phrase in lower_line for phrase in BOILERPLATE_PHRASES
    ):
        return "boilerplate"
    noise_chars = _count_symbols(line) + 2 * (line.count("!!") + line.count("??"))
    if 100 * noise_chars > thresholds.most_noise * len(
        line
    ) or not _SENTENCE_END.search(line):
        return "punctuation"
    return None


def _build_quality_report(text: str, thresholds: QualityThresholds) -> tuple:
    words, lines = _words(text), text.split("\n")
    line_counts = Counter(line for line in lines if line.strip(string.whitespace))
    failures = {
        line: rule
        for line in line_counts
        if (rule := first_failed_rule(line, thresholds))
    }
    n_removed = sum(len(_words(line)) * line_counts[line] for line in failures)
    n_repeated = _count_repeated_words(words)
    base_failed = len(
        words
    ) < thresholds.least_words or 100 * n_repeated > thresholds.most_repeated * len(
        words
    )
    return (
        "\n".join(line for line in lines if line not in failures),
        len(words),
        len(text) - sum(map(text.count, string.whitespace)),
        _count_symbols(text),
        line_counts.total() - len(line_counts),
        n_repeated,
        base_failed,
        not base_failed and 100 * n_removed <= thresholds.most_removed * len(words),
        n_removed,
        *(
            sum(line_counts[line] for line in failures if failures[line] == rule)
            for rule in LINE_RULES
        ),
    )


def _words(text: str) -> list[bytes]:
    """Split text into words. Uses bytes because, unlike ``str``, they split on ASCII whitespace only."""
    return text.encode().split()


def _count_symbols(text: str) -> int:
    return sum(text.count(symbol) for symbol in SYMBOLS if symbol in text)


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[offset:] for offset in range(_REPEAT_WORDS))))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return _REPEAT_WORDS + sum(
        min(next_start - start, _REPEAT_WORDS)
        for start, next_start in zip(starts, starts[1:])
    )
