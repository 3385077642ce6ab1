"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import score_contamination
from shelfmark.llm.jaccard_join import cluster_near_duplicates
from shelfmark.llm.line_rules import clean_lines
from shelfmark.llm.main_text import extract_main_text, train_block_classifier
from shelfmark.llm.packing import plan_sequences
from shelfmark.llm.quality_classifier import (
    is_held_out,
    score_quality,
    train_quality_model,
)
from shelfmark.llm.substring_dedup import remove_repeats
from shelfmark.llm.tables import read_corpus_table
from shelfmark.llm.token_matrices import pack_sequences, read_sequences, write_sequences
from shelfmark.llm.tokens import Vocabulary
from shelfmark.sources.scratch import new_folder


def token_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token id matrices and return metadata and checksums for each stored sequence."""
    output_dir = new_folder(spark, "sequences")
    write_sequences(
        pack_sequences(_read_texts(spark, data_dir), Vocabulary.load()), output_dir
    )
    return read_sequences(spark, output_dir).select(
        "sequence_id",
        F.element_at("cu_seqlens", -1).alias("n_tokens"),
        "doc_ids",
        "pieces",
        "cu_seqlens",
        F.crc32("input_ids").alias("input_ids_crc32"),
        F.crc32("position_ids").alias("position_ids_crc32"),
    )


def jaccard_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.85 on four-word shingles."""
    return cluster_near_duplicates(
        _read_texts(spark, data_dir), words=4, similarity=0.85
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics, what the line rules remove from it, and whether it is kept."""
    return clean_lines(_read_texts(spark, data_dir)).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the holdout labels."""
    texts = _read_texts(spark, data_dir)
    model = train_quality_model(
        texts, read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return score_quality(texts, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings and return each document's removal counts and a digest of its remaining bytes."""
    return remove_repeats(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    return score_contamination(
        _read_texts(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )


def sequence_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a 2,048-token training sequence."""
    return plan_sequences(_read_texts(spark, data_dir), Vocabulary.load())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_classifier(pages))


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
