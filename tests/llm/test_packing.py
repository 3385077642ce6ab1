import os
import zlib
from collections import defaultdict
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfmark.llm.best_fit import best_fit_decreasing
from shelfmark.llm.bin_completion import complete_bins, lower_bound
from shelfmark.llm.packing import plan_sequences
from shelfmark.llm.queries import sequence_plan
from shelfmark.llm.token_matrices import (
    as_matrices,
    pack_sequences,
    read_sequences,
    write_sequences,
)
from shelfmark.llm.tokens import CachingEncoder, Vocabulary
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import run_duckdb_sql, collect_sorted_rows

LENGTHS = st.lists(st.integers(1, 30) | st.integers(6, 14), max_size=11).map(
    lambda values: np.array(values, np.int64)
)
EDGE_CASE_CHARS = [
    *" \n\t\r\xa0\x85\u2003\u3000\u1680\u205f\x1c\x7f\0.,!'#aZéÀß×÷яΩ1²日😀"
]
EDGE_CASE_CHARS += ["'s", "'ll", "word", " the", "<|endoftext|>"]
ROWS = [
    *enumerate(prose(seed, seed * 7 % 90) for seed in range(150)),
    (150, None),
    (151, prose(0, 20_000)),
]
NULL_AND_DUPLICATE_ID_ROWS = [(None, "no id"), (7, "twice"), (7, "twice")]


@cache
def tools(name: str = "byte_bpe_50k.json") -> tuple[Tokenizer, CachingEncoder]:
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    return Tokenizer.from_file(path), CachingEncoder(Vocabulary.load(path))


def encode_with_eos(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [*tools(name)[0].encode(text or "", add_special_tokens=False).ids, 0]


@cache
def fewest_bins(lengths: tuple, rooms: tuple = ()) -> int:
    if not lengths:
        return len(rooms)
    first, *rest = lengths
    states = [
        (*rooms[:i], free_space - first, *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, 30))
    ]
    return min(
        fewest_bins(tuple(rest), tuple(sorted(state)))
        for state in states
        if min(state) >= 0
    )


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = tools(name)[1].encode(pa.array(texts, pa.string()))
    assert [row.tolist() for row in np.split(ids, offsets[1:-1])] == [
        encode_with_eos(text, name) for text in texts
    ]


def test_literal_specials_encodes_special_tokens_as_plain_text():
    ids, _ = CachingEncoder(
        Vocabulary.load(end_id=50256, literal_specials=True)
    ).encode(pa.array(["a<|endoftext|>"]))
    assert ids.tolist().index(50256) == len(ids) - 1


@given(LENGTHS)
def test_best_fit_selects_tightest_bin(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in free_space if space >= length]
        free_space.append(
            (free_space.pop(free_space.index(min(candidates))) if candidates else 30)
            - length
        )
    assert sorted(
        30 - np.bincount(best_fit_decreasing(lengths, 30), lengths)
    ) == sorted(free_space)


@settings(deadline=None, max_examples=400)
@given(LENGTHS)
def test_bin_completion_is_optimal(lengths):
    loads = np.bincount(complete_bins(lengths, 30, 10**6), lengths)
    assert all(0 < load <= 30 for load in loads)
    assert (
        lower_bound(lengths, 30)
        <= len(loads)
        == fewest_bins(tuple(sorted(lengths.tolist(), reverse=True)))
    )


@pytest.mark.parametrize("steps, most", [(0, 1100), (5000, 1099), (10**6, 900)])
def test_bin_completion_improves_on_best_fit_within_step_budget(steps, most):
    lengths = np.repeat([51, 27, 26, 23], [600, 600, 600, 1200])
    loads = np.bincount(complete_bins(lengths, 100, steps), lengths)
    assert len(loads) <= most and loads.max() <= 100


def assert_efficient_packing(plan: pa.Table, rows: list[tuple], capacity: int) -> None:
    expected = []
    for doc_id, text in rows:
        ids = np.array(encode_with_eos(text), "<u4")
        spans = pairwise([0, *range(len(ids), 0, -capacity)[::-1]])
        expected += [
            (doc_id, piece, a, b - a, zlib.crc32(ids[a:b]))
            for piece, (a, b) in enumerate(spans)
        ]
    assert sorted(
        collect_sorted_rows(plan, "doc_id", "piece", "start", "length", "ids_crc32"),
        key=str,
    ) == sorted(expected, key=str)
    token_counts = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        plan, "sequence_id", "offset", "length"
    ):
        assert offset == token_counts[sequence_id] <= capacity - length
        token_counts[sequence_id] += length
    assert len(token_counts) <= 1.02 * sum(token_counts.values()) / capacity


def test_plan_assigns_each_piece_once_without_gaps(spark):
    plan_df = plan_sequences(
        with_conflicting_columns(documents(spark, ROWS + NULL_AND_DUPLICATE_ID_ROWS)),
        Vocabulary.load(),
        128,
        pool=400,
    )
    assert_efficient_packing(plan_df.toArrow(), ROWS + NULL_AND_DUPLICATE_ID_ROWS, 128)


def test_sequence_plan_query_covers_all_documents(spark, small_data):
    rows = collect_sorted_rows(
        run_duckdb_sql("SELECT doc_id, text FROM documents", small_data)
    )
    assert_efficient_packing(sequence_plan(spark, small_data).toArrow(), rows, 2048)


def test_documents_round_trip_through_stored_matrices(spark, tmp_path):
    packed_df = pack_sequences(
        with_conflicting_columns(documents(spark, ROWS)),
        Vocabulary.load(),
        128,
        pool=30_000,
    )
    write_sequences(packed_df, str(tmp_path / "packed"))
    pieces = defaultdict(dict)
    for batch in pq.read_table(tmp_path / "packed").to_batches(100):
        matrices = as_matrices(batch)
        assert (
            matrices.input_ids.shape == matrices.position_ids.shape == (len(batch), 128)
        )
        boundaries = {matrices.input_ids.size}
        for row_index, row in enumerate(batch.to_pylist()):
            for doc_id, piece, (start, end) in zip(
                row["doc_ids"], row["pieces"], pairwise(row["cu_seqlens"])
            ):
                assert matrices.position_ids[row_index, start:end].tolist() == [
                    *range(end - start)
                ]
                pieces[doc_id][piece] = matrices.input_ids[
                    row_index, start:end
                ].tolist()
            assert (
                matrices.n_tokens[row_index] == end
                and not matrices.input_ids[row_index, end:].any()
            )
            boundaries |= {128 * row_index + boundary for boundary in row["cu_seqlens"]}
        assert matrices.cu_seqlens.tolist() == sorted(boundaries)
    for doc_id, text in ROWS:
        assert [
            token for _, ids in sorted(pieces[doc_id].items()) for token in ids
        ] == encode_with_eos(text)
        assert len(pieces[doc_id]) == -(-len(encode_with_eos(text)) // 128)


def test_packing_handles_null_ids_duplicate_ids_and_empty_input(spark, tmp_path):
    packed_df = pack_sequences(
        documents(spark, NULL_AND_DUPLICATE_ID_ROWS).coalesce(1), Vocabulary.load()
    )
    assert collect_sorted_rows(packed_df, "doc_ids", "cu_seqlens") == [
        ([None, 7, 7], [0, 3, 6, 9])
    ]
    write_sequences(
        pack_sequences(documents(spark, []), Vocabulary.load()), str(tmp_path / "none")
    )
    assert read_sequences(spark, str(tmp_path / "none")).isEmpty()
    assert plan_sequences(documents(spark, []), Vocabulary.load()).isEmpty()
