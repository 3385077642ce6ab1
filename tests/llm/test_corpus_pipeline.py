import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import DOCUMENT_COLUMNS, STAGES, run
from shelfmark.llm.tables import CORPUS_TABLES
from tests.llm.corpus import apply_random_edits, prose, with_conflicting_columns
from tests.support import create_df, collect_sorted_rows

ITEM = "Which of these four made-up rivers is the longest one?"
PASSAGE = prose(1, 60)
TEXTS = {
    1: f"{prose(2, 200)}\n{PASSAGE}",
    2: apply_random_edits(f"{prose(2, 200)}\n{PASSAGE}", 0, 2),
    3: f"Home | News | Sport\n{prose(3, 80)} {PASSAGE}",
    4: f"{prose(4, 80)} {ITEM}",
    5: "buy now " * 30,
    6: PASSAGE,
    7: None,
}


@pytest.fixture
def data_dir(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def documents(spark, id_text_pairs):
    rows = [
        (doc_id, text, None, "web", text and len(text))
        for doc_id, text in id_text_pairs
    ]
    return create_df(spark, CORPUS_TABLES["documents"], rows)


def test_each_stage_produces_expected_output(spark, data_dir):
    docs_df, doc_ids_per_stage = documents(spark, TEXTS.items()), []
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, data_dir).toArrow())
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df, "doc_id")]
        )
    assert doc_ids_per_stage == [[1, 2, 3, 4, 6], [1, 3, 4, 6], [1, 3, 4], [1, 3]]
    assert collect_sorted_rows(docs_df) == collect_sorted_rows(
        documents(spark, [(1, TEXTS[1]), (3, f"{prose(3, 80)} ")])
    )
    piece_columns = "doc_id", "piece", "length", "ids_crc32"
    assert collect_sorted_rows(
        run(spark, data_dir), *piece_columns
    ) == collect_sorted_rows(STAGES[-1][1](spark, docs_df, data_dir), *piece_columns)


@pytest.mark.parametrize(
    "name, ids",
    [
        ("quality_rules", [None, 1, 1, 3]),
        ("near_duplicates", [1, 2, 3]),
        ("repeated_passages", [1, 2, 3]),
        ("decontamination", [1, 2, 3]),
        ("packing", [None, 1, 1, 2, 3]),
    ],
)
def test_stages_handle_edge_case_rows(spark, data_dir, name, ids):
    rows = [
        (None, prose(0, 20)),
        (1, prose(1, 20)),
        (1, prose(1, 20)),
        (2, None),
        (3, prose(3, 100_000)),
    ]
    result_df = dict(STAGES)[name](
        spark, with_conflicting_columns(documents(spark, rows)), data_dir
    )
    assert name == "packing" or tuple(result_df.columns) == DOCUMENT_COLUMNS
    assert collect_sorted_rows(
        result_df.filter("piece = 0") if name == "packing" else result_df, "doc_id"
    ) == [(doc_id,) for doc_id in ids]


def test_empty_table(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).isEmpty()
