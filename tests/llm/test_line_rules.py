import re
from collections import Counter

import pytest

from shelfmark.llm.line_rules import clean_lines, first_failed_rule
from shelfmark.llm.queries import line_quality
from shelfmark.llm.tables import read_corpus_table
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import run_duckdb_sql, collect_sorted_rows

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
WORD = re.compile(r"[^ \t-\r]+")


def brute_force_statistics(text: str) -> tuple:
    words = WORD.findall(text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_duplicate_lines = sum(
        line in lines[:idx] for idx, line in enumerate(lines) if WORD.search(line)
    )
    base_failed = len(words) < 10 or 5 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        num_duplicate_lines,
        len(repeated_positions),
        base_failed,
    )


@pytest.mark.parametrize(
    "line, rule",
    [
        ("The tide came in.", None),
        ('She asked: "Why?"\r', None),
        ("It rained. Then it was cut o", None),
        ("潮が満ちた。", None),
        ("It cost $5 & was 10% off, they said.", None),
        ("Home | News | About us | Contact.", "navigation"),
        ("Shop > Garden > Tools", "navigation"),
        ("Read more...", "navigation"),
        ("This site uses cookies.", "boilerplate"),
        (f"{prose(1, 40)} They changed their privacy policy.", None),
        ("cheap shoes best price", "punctuation"),
        ("buy### now.*** ok.", "punctuation"),
        ("BUY!! NOW!! TODAY!!", "punctuation"),
    ],
)
def test_line_rules(line, rule):
    assert first_failed_rule(line) == rule


def test_statistics_match_brute_force(spark):
    texts = [
        *(f"{prose(1, 5)} {prose(2, size)} {prose(1, 5)}" for size in (39, 40)),
        *(prose(3, size) for size in (0, 9, 10)),
        "a " * 6,
        "a b c d e f x a b c d e f",
        "x\ny\nx\nx \n \n \n\xa0\n\xa0\nx",
        "日本\u3000語\x1c😀\v<#>\f|",
    ]
    actual = collect_sorted_rows(
        clean_lines(documents(spark, enumerate(texts))), "doc_id", *STATISTICS
    )
    assert actual == [
        (doc_id, *brute_force_statistics(text)) for doc_id, text in enumerate(texts)
    ]


def test_query_matches_brute_force(spark, small_data):
    rows = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, coalesce(text, '') FROM documents", small_data)
    )
    actual = collect_sorted_rows(line_quality(spark, small_data), "doc_id", *STATISTICS)
    assert actual == [(doc_id, *brute_force_statistics(text)) for doc_id, text in rows]


def test_filters_lines_then_rejects_heavily_filtered_documents(spark):
    nav_line = "Home | News | Sport | Weather"
    long_text = prose(3, 500_000)
    rows = [
        (1, f"{nav_line}\n{prose(1, 30)}\n\nBye."),
        (2, f"{nav_line}\n{prose(2, 12)}"),
        (3, None),
        (3, None),
        (None, long_text),
    ]
    cleaned_df = clean_lines(with_conflicting_columns(documents(spark, rows)))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "kept", "n_navigation_lines", "key"
    ) == [
        (None, long_text, True, 0, "extra"),
        (1, f"{prose(1, 30)}\n\nBye.", True, 1, "extra"),
        (2, prose(2, 12), False, 1, "extra"),
        *[(3, None, False, 0, "extra")] * 2,
    ]
    assert clean_lines(documents(spark, [])).isEmpty()


def test_filter_decisions_match_quality_labels(spark, small_data):
    labelled_df = line_quality(spark, small_data).join(
        read_corpus_table(spark, small_data, "labels"), "doc_id"
    )
    decisions = collect_sorted_rows(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        sum(quality == is_kept for quality, is_kept in decisions)
        >= 0.98 * len(decisions)
        > 0
    )
