"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = "key count row rank start removed Kept score n_words hash length words bucket a.b".split()


def prose(seed: int, num_words: int) -> str:
    """Generate random sentences. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioubdklmnrstéß", k=rng.randint(2, 9)))
        for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if idx % 9 == 8 or idx == num_words - 1 else word
        for idx, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    """Return the text with random word substitutions, insertions and deletions."""
    rng, words = random.Random(seed), text.split(" ")
    for edit_idx in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"x{seed}y{edit_idx}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_df(spark, "doc_id long, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))
