"""Build a training sequence plan from raw documents: clean, deduplicate, decontaminate and pack.

Every stage but the last takes and returns the ``documents`` schema; extra columns are dropped.
The first stage filters out null and blank texts. The next three drop rows with a null id and deduplicate
by id, keeping the row with the maximum text value. Nulls in other columns are preserved, long texts are
not truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.decontamination import drop_contaminated
from shelfmark.llm.jaccard_join import drop_near_duplicates
from shelfmark.llm.line_rules import clean_lines
from shelfmark.llm.packing import plan_sequences
from shelfmark.llm.substring_dedup import remove_repeats
from shelfmark.llm.tables import read_corpus_table
from shelfmark.llm.tokens import Vocabulary
from shelfmark.sources.scratch import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove non-prose lines and drop documents that fail the quality rules."""
    cleaned_df = clean_lines(docs.select(*DOCUMENT_COLUMNS)).filter("kept")
    return _recompute_n_chars(cleaned_df, changed="n_words_removed > 0")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 100-byte substring, and drop documents left blank as a result."""
    deduped_df = remove_repeats(docs.select(*DOCUMENT_COLUMNS))
    return _recompute_n_chars(
        deduped_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")),
        changed="n_removed > 0",
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_corpus_table(spark, sf_dir, "benchmark")
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return plan_sequences(docs, Vocabulary.load())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame, changed: str) -> DataFrame:
    length = F.when(F.expr(changed), F.length("text")).otherwise(F.col("n_chars"))
    return docs.withColumn("n_chars", length).select(*DOCUMENT_COLUMNS)
