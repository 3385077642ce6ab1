import hashlib
import os
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.arrays import parent_row_indices
from shelfmark.llm.queries import repeated_passages
from shelfmark.llm.substring_dedup import (
    EXCERPT_BYTES,
    SHARD_BYTES,
    _find_duplicate_windows,
    remove_repeats,
)
from shelfmark.llm.suffix_array import compute_lcp_array, merge_runs, sort_suffixes
from shelfmark.session import default_setting
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    prose,
    with_conflicting_columns,
)
from tests.support import records, run_duckdb_sql, collect_sorted_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"\0", b"\xff", b"abaab", b"abaab" * 9]), max_size=60
).map(b"".join)


def brute_force_dedup(rows: list[tuple], width: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                mask[start : start + width] = b"x" * width
            seen.add(data[start : start + width])
        spans = [
            {"start": span.start(), "end": span.end()}
            for span in re.finditer(b"x+", mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                mask.count(b"x"),
                spans,
                bytes(b for b, removed in zip(data, mask) if not removed),
            )
        )
    return result


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 120))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffixes, groups = sort_suffixes(data, depth)
    prefixes = [text[start : start + depth] for start in suffixes]
    assert prefixes == sorted(text[start : start + depth] for start in range(len(text)))
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert compute_lcp_array(data, suffixes, groups, depth).tolist() == expected_lcp


@given(
    st.lists(
        st.sets(st.tuples(*[st.sampled_from([0, 32, 200])] * 3), min_size=1), min_size=1
    ),
    st.randoms(),
)
def test_merge_runs_reports_all_but_first_occurrence_of_each_window(runs, rng):
    windows = [window for run in runs for window in sorted(run)]
    positions = rng.sample(range(len(windows)), len(windows))
    first_positions = {
        window: position
        for position, window in sorted(zip(positions, windows), reverse=True)
    }
    duplicates = merge_runs(
        np.array(windows, np.uint8),
        parent_row_indices([*map(len, runs)]),
        np.array(positions),
    )
    assert duplicates.tolist() == sorted(set(positions) - set(first_positions.values()))


@pytest.mark.parametrize(
    "width, shard, bucket", [(100, 2**19, 2**18), (100, 3000, 2000), (7, 20_000, 5000)]
)
def test_dedup_matches_brute_force_across_shard_and_bucket_sizes(
    spark, width, shard, bucket
):
    passage = prose(1, 80)
    long_text = prose(2, 25_000)
    texts = [
        *(
            f"{prose(100 + n, 20)}<{passage[n : 2 * n]}>{prose(300 + n, n % 3)}"
            for n in range(60, 130)
        ),
        *(apply_random_edits(prose(3, 200), seed, seed % 4) for seed in range(30)),
        *(f"{'=' * size}{prose(size, 5)}" for size in (99, 100, 101, 400)),
        *(
            "ab" * 51,
            "xyz" * 100,
            "q" * 100,
            f"{long_text} {long_text[5000:90_000]}",
            long_text[60_000:70_000],
            None,
            "",
            "short",
        ),
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts, -5))
    deduped_df = remove_repeats(documents(spark, rows), width, shard, bucket)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"
    ) == brute_force_dedup(rows, width)


def test_duplicate_windows_of_common_passage_are_reported_as_ranges(spark):
    passage = prose(1, 300)
    rows = [
        (n, f"{prose(100 + n, 5)} {passage} {prose(200 + n, 5)}") for n in range(40)
    ]
    with (
        default_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ),
        default_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k"),
        default_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        actual = collect_sorted_rows(
            _find_duplicate_windows(documents(spark, rows), 100, SHARD_BYTES, 2500)
        )
    first_occurrences, expected = {}, []
    for doc_id, text in rows:
        data = text.encode()
        for start in range(len(data) - 99):
            if first_occurrences.setdefault(
                data[start : start + 100], (doc_id, start)
            ) != (doc_id, start):
                expected.append((doc_id, start))
    assert [
        (doc_id, start + n)
        for doc_id, start, window_count in actual
        for n in range(window_count)
    ] == expected
    assert len(actual) < 2 * len(passage)


@pytest.mark.parametrize("bucket", [300, 3000])
def test_duplicates_around_common_phrase_are_detected_across_buckets(spark, bucket):
    phrase = prose(1, 12)
    texts = [
        f"{prose(100 + n, 9)} {prose(10 + n % 7, 9)} {phrase} {prose(20 + n % 11, 9)}"
        for n in range(120)
    ]
    rows = list(enumerate([*texts, " ".join(texts[::5])], -60))
    deduped_df = remove_repeats(documents(spark, rows), shard=1000, bucket=bucket)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"
    ) == brute_force_dedup(rows, 100)


def test_duplicate_spanning_two_excerpts_in_one_shard_is_fully_removed(spark):
    passage = prose(1, 100)
    filler = prose(2, 20_000).encode()[: EXCERPT_BYTES - 300].decode(errors="ignore")
    rows = [(1, f"{passage} {prose(3, 600)} {passage}"), (2, f"{filler}<{passage}>")]
    deduped_df = remove_repeats(documents(spark, rows), shard=3000)
    assert collect_sorted_rows(
        deduped_df, "doc_id", "n_bytes", "n_removed", "removed", "kept_bytes"
    ) == brute_force_dedup(rows, 100)


def test_repeated_passages_query_matches_brute_force(spark, small_data):
    rows = brute_force_dedup(
        collect_sorted_rows(
            run_duckdb_sql("SELECT doc_id, text FROM documents", small_data)
        ),
        100,
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in rows
    ]
    assert collect_sorted_rows(repeated_passages(spark, small_data)) == expected


def test_handles_edge_case_rows_and_split_multibyte_characters(spark):
    text, long_text = prose(1, 40), "z" * 3_000_000
    rows = [
        (None, text),
        (1, f"{text}é"),
        (1, f"{text}é"),
        (2, None),
        (2, f"{text}è!"),
        (3, None),
        (4, long_text),
    ]
    rows_by_id = {
        row["doc_id"]: row
        for row in records(
            remove_repeats(with_conflicting_columns(documents(spark, rows)))
        )
    }
    assert {doc_id: row["text"] for doc_id, row in rows_by_id.items()} == {
        1: f"{text}é",
        2: "!",
        3: None,
        4: "z",
    }
    assert (
        rows_by_id[2]["kept_bytes"],
        rows_by_id[2]["start"],
        rows_by_id[2]["a.b"],
    ) == (b"\xa8!", "extra", "extra")


def test_empty_table(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
