import re

import pytest

from shelfmark.expected_sql import expected_sql
from shelfmark.llm.decontamination import (
    FILTER_SLOTS,
    find_contained_items,
    score_contamination,
    drop_contaminated,
)
from shelfmark.llm.queries import benchmark_contamination
from shelfmark.llm.tables import CORPUS_TABLES
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_df,
    run_duckdb_sql,
    collect_sorted_rows,
)


def benchmark(spark, rows):
    return create_df(spark, CORPUS_TABLES["benchmark"], rows)


def shingles(text: str) -> set:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


@pytest.mark.parametrize(
    "slots", [FILTER_SLOTS, 1], ids=["sparse filter", "full filter"]
)
def test_containment_search_matches_brute_force_across_item_sizes(
    spark, monkeypatch, slots
):
    monkeypatch.setattr("shelfmark.llm.decontamination.FILTER_SLOTS", slots)
    items = [
        (size, prose(size, size)) for size in (5, 9, 14, 19, 20, 35, 36, 64, 150, 400)
    ]
    texts = [
        f"{prose(900 + seed, 60)} {apply_random_edits(item, seed, seed * size // 150)}"
        for size, item in items
        for seed in range(16)
    ]
    texts += [
        " ".join(item.split()[: 4 + (size - 4) * 4 // 5 + delta])
        for size, item in items
        for delta in (-1, 0, 1)
    ]
    containment_scores = (
        (doc_id, item_id, len(shingles(text) & shingles(item)) / len(shingles(item)))
        for doc_id, text in enumerate(texts)
        for item_id, item in items
    )
    matches_df = find_contained_items(
        documents(spark, enumerate(texts)), benchmark(spark, items)
    )
    assert collect_sorted_rows(matches_df) == [
        row for row in containment_scores if row[2] >= 0.8
    ]


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_sql(expected_sql("benchmark_contamination"), small_data)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(benchmark_contamination(spark, small_data), expected)


def test_finds_item_contained_in_most_documents(spark):
    item = prose(0, 12)
    rows = [
        (doc_id, f"{prose(doc_id, 6)} {item if doc_id % 3 else ''}")
        for doc_id in range(1, 5000)
    ]
    matches_df = find_contained_items(
        documents(spark, rows), benchmark(spark, [(7, item)])
    )
    assert collect_sorted_rows(matches_df) == [
        (doc_id, 7, 1.0) for doc_id, _ in rows if doc_id % 3
    ]


def test_handles_edge_case_rows(spark):
    item = "What is the boiling point of water at sea level?"
    items = [
        (1, item),
        (1, item),
        (1, "Yes or no"),
        (2, None),
        (3, "?!"),
        (None, prose(5, 20)),
    ]
    contaminated_rows = [
        (1, f"{prose(1, 300_000)} {item.upper().replace(' ', ',\n')}"),
        (2, "yes, or no?"),
        (None, item),
    ]
    clean_rows = [(3, None), (4, ""), (5, prose(5, 20)), (6, "Say yes or no to it.")]
    input_df = with_conflicting_columns(
        documents(spark, contaminated_rows + clean_rows + clean_rows)
    )
    result_df = drop_contaminated(
        input_df, with_conflicting_columns(benchmark(spark, items))
    )
    assert (
        result_df.columns == input_df.columns
        and collect_sorted_rows(result_df, "doc_id", "text") == clean_rows
    )


def test_empty_tables(spark):
    assert collect_sorted_rows(
        score_contamination(documents(spark, [(1, "a")]), benchmark(spark, []))
    ) == [(1, False, 0, 0.0)]
    assert score_contamination(
        documents(spark, []), benchmark(spark, [(1, "a")])
    ).isEmpty()
