"""End-to-end tests for each CLI command. All texts, pages, turns and archives are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfmark.llm.cli import main
from shelfmark.llm.warc import list_archives, read_warcs
from tests.llm.corpus import apply_random_edits, prose
from tests.support import collect_sorted_rows

ITEM = "Which of these four made-up rivers is the longest one?"
PASSAGE = prose(1, 12)


@pytest.fixture
def stored(tmp_path):
    def write_parquet(name: str, **columns: list) -> str:
        pq.write_table(pa.table(columns), tmp_path / name)
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, tmp_path):
    def run_command(command: str, source: str, *options: str) -> str:
        main(
            [
                command,
                "--source",
                source,
                "--output",
                str(tmp_path / command),
                *options,
            ],
            spark,
        )
        return str(tmp_path / command)

    return run_command


def test_commands_can_be_chained(stored, run):
    original_text = f"{prose(2, 100)} {PASSAGE}"
    texts = [
        f"Home | News | Sport\n{original_text}",
        apply_random_edits(original_text, 0, 5),
        f"{PASSAGE} {prose(3, 20)}",
        ITEM,
        "buy " * 30,
    ]
    table_path = run(
        "clean-lines", stored("documents", doc_id=[1, 2, 3, 4, 5], text=texts)
    )
    table_path = run(
        "drop-near-duplicates", table_path, "--words", "2", "--similarity", "0.7"
    )
    table_path = run("remove-repeats", table_path, "--width", "50")
    table_path = run(
        "decontaminate",
        table_path,
        "--benchmark",
        stored("benchmark", item_id=[1], text=[ITEM]),
    )
    assert collect_sorted_rows(pq.read_table(table_path), "doc_id", "text") == [
        (1, original_text),
        (3, f" {prose(3, 20)}"),
    ]

    planned_lengths = pq.read_table(
        run("plan-sequences", table_path, "--capacity", "64")
    )["length"].to_pylist()
    packed_offsets = pq.read_table(
        run("pack-sequences", table_path, "--capacity", "64", "--end-id", "7")
    )["cu_seqlens"].to_pylist()
    assert max(planned_lengths) == 64 and sum(planned_lengths) == sum(
        offsets[-1] for offsets in packed_offsets
    )


def test_extract_text_format_chats_and_score_quality(stored, run):
    pages_path = stored(
        "pages", html=[f"<nav>Home</nav><article><p>{PASSAGE}</article>"]
    )
    assert collect_sorted_rows(
        pq.read_table(run("extract-text", pages_path)), "text"
    ) == [(PASSAGE,)]
    turns_path = stored("turns", conv_id=[1], turn=[0], role=["user"], text=["Hello."])
    assert collect_sorted_rows(
        pq.read_table(run("format-chats", turns_path)), "text"
    ) == [("### user:\nHello.</turn>\n",)]
    documents_path = stored("documents", doc_id=[1], text=[PASSAGE])
    labels_path = stored("labels", doc_id=[1], quality=[1])
    assert collect_sorted_rows(
        pq.read_table(run("score-quality", documents_path, "--labels", labels_path)),
        "predicted",
    ) == [(1,)]


def test_convert_arcs_requires_new_output_directory(spark, run, tmp_path):
    (tmp_path / "old.arc").write_text(
        "filedesc://a 0 1996 text/plain 4\n1 0\n\ndns:a.example 0 1996 text/dns 1\nx\n"
    )
    converted_df = read_warcs(
        list_archives(spark, run("convert-arcs", str(tmp_path / "old.arc")))
    )
    assert collect_sorted_rows(converted_df, "record_type", "payload") == [
        ("metadata", b"1 0\n"),
        ("response", b"x"),
    ]
    with pytest.raises(SystemExit):
        run("convert-arcs", str(tmp_path / "old.arc"))
