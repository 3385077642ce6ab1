"""Tests for chat formatting. All conversation turns are synthetic."""

import hashlib
import random

from shelfmark.llm.chat import conversation_digests, format_conversations, parse_turns
from shelfmark.llm.tables import CORPUS_TABLES
from tests.llm.corpus import with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

CONTROL_FRAGMENTS = [
    "#",
    "##",
    "### ",
    "\\",
    "\\h",
    "\\n",
    "e",
    "</turn>",
    "</turn>\n",
    "</",
    "turn>",
    ":\n",
    "é",
    "😀",
    "user",
]


def turns(spark, rows):
    return create_df(spark, CORPUS_TABLES["conversations"], rows)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_applies_chat_template_and_loss_mask(spark):
    formatted_df = format_conversations(
        turns(spark, [(1, 1, "assistant", "Ça va ###"), (1, 0, "user", "Ça va?")])
    )
    [(text, [span])] = collect_sorted_rows(formatted_df, "text", "loss_mask")
    assert text == "### user:\nÇa va?</turn>\n### assistant:\nÇa va \\h</turn>\n"
    assert text[span["start"] : span["end"]] == "Ça va \\h"


def test_text_with_template_delimiters_round_trips_across_parts(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id, num_turns in enumerate([500, *range(1, 40)]):
        roles = rng.choices(
            ["user", "assistant", "".join(rng.choices(CONTROL_FRAGMENTS, k=3))],
            k=num_turns,
        )
        messages = [
            (role, "".join(rng.choices(CONTROL_FRAGMENTS, k=rng.randrange(9))))
            for role in roles
        ]
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        rows += [(conv_id, turn, *message) for turn, message in enumerate(messages, -3)]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                num_turns,
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    formatted_df = format_conversations(
        turns(spark, rng.sample(rows, len(rows))), turns_per_section=64, part_bytes=900
    )
    assert [
        row[:5] for row in collect_sorted_rows(conversation_digests(formatted_df))
    ] == expected
    assert (
        max(len(text) for (text,) in collect_sorted_rows(formatted_df, "text")) < 1200
    )


def test_only_single_part_conversations_are_flagged_whole(spark):
    rows = [
        (1, 0, "a"),
        (1, 1, "b"),
        (2, 0, "a"),
        (2, 9, "b"),
        (3, 0, "a" * 99),
        (3, 1, "b"),
        (None, 9, "a"),
    ]
    turns_df = turns(
        spark, [(conv_id, turn, "user", text) for conv_id, turn, text in rows]
    )
    formatted_df = format_conversations(turns_df, turns_per_section=4, part_bytes=90)
    assert collect_sorted_rows(formatted_df, "conv_id", "whole") == [
        (None, True),
        (1, True),
        *[(2, False)] * 2,
        *[(3, False)] * 2,
    ]
    assert collect_sorted_rows(
        conversation_digests(formatted_df), "conv_id", "n_turns"
    ) == [(None, 1), (1, 2), (2, 2), (3, 2)]


def test_handles_edge_case_rows(spark):
    long_text = "word " * 1_000_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 1, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(
            turns(spark, [*rows, (None, 0, "assistant", long_text)])
        )
    )
    actual = [
        (conv_id, *turn)
        for conv_id, *_, text in collect_sorted_rows(formatted_df.drop("loss_mask"))
        for turn in parse_turns(text)
    ]
    tied_turns = [(1, "user", text) for text in "aab"]
    assert actual == [
        (None, "assistant", long_text),
        *tied_turns,
        (1, "", ""),
        (1, "user", "last"),
    ]
    assert conversation_digests(format_conversations(turns(spark, []))).isEmpty()
