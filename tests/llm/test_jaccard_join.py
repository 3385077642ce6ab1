import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelfmark.expected_sql import expected_sql
from shelfmark.llm import jaccard_join
from shelfmark.llm.arrays import mix64, lengths_to_offsets
from shelfmark.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from shelfmark.llm.part_enum import PartEnum
from shelfmark.llm.queries import jaccard_classes
from shelfmark.llm.shingles import shingle_sets
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, run_duckdb_sql, collect_sorted_rows


def shingles(text: str | None, width: int) -> set:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    doc_shingles = {doc_id: shingles(text, width) for doc_id, text in rows}
    component_ids, degrees = {doc_id: doc_id for doc_id in doc_shingles}, dict.fromkeys(
        doc_shingles, 0
    )
    for a, b in combinations(doc_shingles, 2):
        if (overlap := len(doc_shingles[a] & doc_shingles[b])) and overlap >= Fraction(
            threshold
        ) * len(doc_shingles[a] | doc_shingles[b]):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: min_id if component == max_id else component
                for doc_id, component in component_ids.items()
            }
    return sorted(
        (doc_id, len(doc_shingles[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in doc_shingles
    )


@given(
    st.lists(
        st.none() | st.text("abAé \n\t\0\xa0", max_size=40), min_size=2, max_size=5
    ),
    st.integers(1, 5),
)
def test_shingle_hashing_preserves_intersection_sizes(texts, width):
    values, offsets = shingle_sets(pa.array(texts, pa.string()), width)
    hashed_sets = [set(row) for row in np.split(values, offsets[1:-1])]
    raw_sets = [shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in raw_sets for b in raw_sets
    ]


@pytest.mark.parametrize(
    "threshold, parts, omitted", [(0.85, 3, 1), (0.8, 3, 1), (0.5, 4, 2), (0.9, 1, 0)]
)
def test_shared_signatures_exceed_pruning_budget_at_threshold(
    threshold, parts, omitted
):
    scheme = PartEnum(threshold, parts, omitted)
    rng = random.Random(1)
    for overlap in (*range(10, 100), *range(100, 700, 7)):
        num_differences = int(overlap / scheme.threshold) - overlap
        num_left_only = rng.choice(
            [0, num_differences // 2, rng.randint(0, num_differences)]
        )
        elements = mix64(np.arange(overlap + num_differences) + 10_000 * overlap)
        pair = elements[: num_left_only + overlap], elements[num_left_only:]
        sizes, signatures = np.array([*map(len, pair)]), [{}, {}]
        for step in scheme.STEPS:
            for row, group, key in zip(
                *scheme.signatures(
                    np.concatenate(pair), lengths_to_offsets(sizes), step
                )
            ):
                signatures[row][key] = step, group
        for row in (0, 1):
            steps, groups = zip(
                *(
                    signatures[row][key]
                    for key in signatures[0].keys() & signatures[1].keys()
                )
            )
            cost = sum(
                count >= rank
                for rank in scheme.costly_ranks()
                for count in Counter(groups).values()
            )
            assert cost > scheme.spare(sizes, steps[0])[row]


@pytest.mark.parametrize(
    "width, similarity, block", [(4, "0.85", 4000), (5, "0.8", 2**19)]
)
def test_clusters_and_edge_counts_match_brute_force(spark, width, similarity, block):
    passage = prose(1, 60)
    edit_chain = [prose(2, 150)]
    for step in range(30):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 3))
    texts = [
        *edit_chain,
        *(apply_random_edits(prose(3, 120), seed, seed % 5) for seed in range(60)),
        *(
            apply_random_edits(prose(size, size), seed, 1 + size // 60)
            for size in range(4, 200, 5)
            for seed in range(3)
        ),
        *(f"{passage} {prose(500 + seed, seed)}" for seed in range(50)),
        *[prose(4, 30)] * 40,
        *(
            None,
            "",
            " \n",
            "",
            "One",
            "one",
            "ONE\t",
            "É",
            "é",
            "a b",
            "a b c",
            "a a a a a a",
            "a a a a a a a a",
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -20))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), width, float(similarity), block
    )
    assert collect_sorted_rows(clusters_df) == (
        expected := brute_force_clusters(rows, width, similarity)
    )
    deduplicated_df = drop_near_duplicates(
        documents(spark, rows), width, float(similarity), block
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sorted(
        {(component,) for _, _, component, _ in expected}
    )


def test_query_matches_reference_sql(spark, small_data):
    expected = run_duckdb_sql(expected_sql("jaccard_classes"), small_data)
    assert any(expected["n_links"].to_pylist())
    assert_same_rows(jaccard_classes(spark, small_data), expected)


def test_scales_linearly_with_large_cluster_and_common_passage(spark, monkeypatch):
    candidate_counts = []
    original_links = jaccard_join._links

    def links_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_links(candidates_df, *args)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    base_text, passage = prose(0, 200), prose(1, 60)
    texts = [
        text
        for seed in range(2, 1502)
        for text in (f"{base_text} {seed}", f"{passage} {prose(seed, 80)}")
    ]
    assert (
        drop_near_duplicates(documents(spark, enumerate(texts)), block=2**14).count()
        == 1501
    )
    assert sum(candidate_counts) < 1700


def test_handles_edge_case_rows_and_very_long_texts(spark):
    long_text = prose(1, 400_000)
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, None),
        (2, "A  B"),
        (3, None),
        (4, long_text),
        (5, f"{long_text} more"),
    ]
    input_df = with_conflicting_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (1, "a b"),
        (3, None),
        (4, long_text),
    ]


def test_empty_table(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()
