"""Prepare training text, one step per command.

Each command reads --source and writes to a new --output directory, which the next command can read.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfmark.commands import add_commands
from shelfmark.llm import (
    chat,
    decontamination,
    jaccard_join,
    line_rules,
    main_text,
    packing,
    quality_classifier,
    substring_dedup,
    token_matrices,
    warc,
)
from shelfmark.llm.tokens import SEQUENCE_TOKENS, Vocabulary
from shelfmark.session import build_session, default_setting
from shelfmark.sources.files import FileSystem
from shelfmark.sources.scratch import (
    ARROW_BATCH_BYTES_CONF,
    SMALL_BATCH_SIZE,
    scratch_scope,
)

OPTIONS = {
    "source": {
        "help": "Parquet table to read; for convert-arcs, a folder of ARC files"
    },
    "output": {"help": "new folder to write to"},
    "labels": {"help": "Parquet table of doc_id and quality, which is 0 or 1"},
    "benchmark": {"help": "Parquet table of item_id and text"},
    "tokenizer": {
        "help": "tokenizer file; by default byte_bpe_50k.json in TOKENIZER_DIR"
    },
    "words": {"type": int, "help": "words in a shingle"},
    "similarity": {"type": float, "help": "least Jaccard similarity of near copies"},
    "containment": {
        "type": float,
        "help": "least share of an item's shingles that contaminates a document",
    },
    "width": {"type": int, "help": "least length of a repeated passage, in bytes"},
    "capacity": {"type": int, "help": "tokens in a sequence"},
    "end_id": {"type": int, "help": "the id that ends every document"},
    "training_rows": {"type": int, "help": "most labelled documents to learn from"},
}


def convert_arcs(spark: SparkSession, source: str, output: str) -> None:
    """Convert ARC files to WARC files, deduplicating identical payloads."""
    warc.write_warcs(
        warc.deduplicate_payloads(warc.convert_arcs(warc.list_archives(spark, source))),
        output,
    )


def extract_text(spark: SparkSession, source: str, output: str) -> None:
    """Replace each page's HTML with its extracted main text."""
    pages = spark.read.parquet(source)
    main_text.extract_main_text(
        pages, main_text.train_block_classifier(pages)
    ).write.parquet(output)


def clean_lines(spark: SparkSession, source: str, output: str) -> None:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    documents = spark.read.parquet(source)
    line_rules.clean_lines(documents).filter("kept").drop(
        "kept", "base_failed"
    ).write.parquet(output)


def score_quality(
    spark: SparkSession,
    source: str,
    labels: str,
    output: str,
    training_rows: int = quality_classifier.TRAINING_ROWS,
) -> None:
    """Train a quality classifier on the labelled documents and score all documents."""
    documents = spark.read.parquet(source)
    model = quality_classifier.train_quality_model(
        documents, spark.read.parquet(labels), training_rows
    )
    quality_classifier.score_quality(documents, model).write.parquet(output)


def drop_near_duplicates(
    spark: SparkSession,
    source: str,
    output: str,
    words: int = jaccard_join.SHINGLE_WORDS,
    similarity: float = jaccard_join.SIMILARITY_THRESHOLD,
) -> None:
    """Keep the first document in each cluster of exact and near duplicates."""
    jaccard_join.drop_near_duplicates(
        spark.read.parquet(source), words, similarity
    ).write.parquet(output)


def remove_repeats(
    spark: SparkSession,
    source: str,
    output: str,
    width: int = substring_dedup.WINDOW_BYTES,
) -> None:
    """Remove duplicate substrings after their first occurrence and record the removed spans."""
    substring_dedup.remove_repeats(spark.read.parquet(source), width).drop(
        "kept_bytes"
    ).write.parquet(output)


def decontaminate(
    spark: SparkSession,
    source: str,
    benchmark: str,
    output: str,
    words: int = decontamination.SHINGLE_WORDS,
    containment: float = decontamination.CONTAINMENT_THRESHOLD,
) -> None:
    """Drop the documents that contain a benchmark item."""
    documents = spark.read.parquet(source)
    items = spark.read.parquet(benchmark)
    decontamination.drop_contaminated(
        documents, items, words, containment
    ).write.parquet(output)


def format_chats(spark: SparkSession, source: str, output: str) -> None:
    """Write conversations as training text with a loss mask."""
    chat.format_conversations(spark.read.parquet(source)).write.parquet(output)


def plan_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> None:
    """Assign each document chunk to a sequence position, aiming for as few sequences as possible."""
    vocabulary = Vocabulary.load(tokenizer, end_id=end_id)
    packing.plan_sequences(
        spark.read.parquet(source), vocabulary, capacity
    ).write.parquet(output)


def pack_sequences(
    spark: SparkSession,
    source: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = 0,
    capacity: int = SEQUENCE_TOKENS,
) -> None:
    """Write the documents as packed matrices of token IDs."""
    documents = spark.read.parquet(source)
    vocabulary = Vocabulary.load(tokenizer, end_id=end_id)
    token_matrices.write_sequences(
        token_matrices.pack_sequences(documents, vocabulary, capacity), output
    )


COMMANDS = (
    convert_arcs,
    extract_text,
    clean_lines,
    score_quality,
    drop_near_duplicates,
    remove_repeats,
    decontaminate,
    format_chats,
    plan_sequences,
    pack_sequences,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m shelfmark.llm", description=__doc__
    )
    add_commands(
        parser.add_subparsers(required=True, metavar="command"), COMMANDS, OPTIONS
    )
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    spark = spark or build_session()
    # Fail fast: Spark also rejects an existing path, but only after all the work that precedes the write.
    if FileSystem(spark, options["output"]).exists(options["output"]):
        parser.error(f"the output folder must be new: {options['output']}")
    with scratch_scope(spark), default_setting(
        spark, ARROW_BATCH_BYTES_CONF, SMALL_BATCH_SIZE
    ):
        command(spark, **options)
