"""Substring matching of many search terms against many texts without a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join

FRAGMENT_LENGTH = 4
MAX_BROADCAST_BYTES = 8 * 2**20


def substring_join(
    texts: DataFrame, text_col: str, terms: DataFrame, term_col: str
) -> DataFrame:
    """Join rows where the lowercased text contains the lowercased term as a literal substring.

    Null and empty terms match nothing. Each term is indexed by one of its character n-grams, and an
    equi-join on that n-gram generates candidate pairs, which are then verified with a full substring
    check. Terms are broadcast if they total at most ``MAX_BROADCAST_BYTES``; otherwise both sides
    are shuffled by n-gram, and frequent n-grams are salted.
    """
    indexed_terms = terms.withColumn("_needle", F.lower(term_col)).filter(
        "_needle != ''"
    )
    ngram_start = F.greatest(
        F.expr(f"(length(_needle) - {FRAGMENT_LENGTH}) DIV 2 + 1"), F.lit(1)
    ).cast("int")
    indexed_terms = indexed_terms.withColumn(
        "_fragment", F.substr("_needle", ngram_start, F.lit(FRAGMENT_LENGTH))
    )
    row_bytes = F.octet_length(F.to_json(F.struct("*")))
    ngram_lengths, total_bytes = indexed_terms.agg(
        F.collect_set(F.length("_fragment")), F.sum(row_bytes)
    ).first()

    patterns = (
        f"(?s)(?=(.{{{length}}}))" for length in ngram_lengths or [FRAGMENT_LENGTH]
    )
    ngram_arrays = (
        F.regexp_extract_all("_haystack", F.lit(pattern), 1) for pattern in patterns
    )
    text_ngrams = texts.withColumn("_haystack", F.lower(text_col)).withColumn(
        "_fragment", F.explode(F.array_distinct(F.concat(*ngram_arrays)))
    )
    if (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        candidates = text_ngrams.join(F.broadcast(indexed_terms), "_fragment")
    else:
        candidates = salted_join(
            text_ngrams.withColumn("_row", F.xxhash64(*texts.columns)),
            indexed_terms,
            "_fragment",
            "_row",
        )
    return candidates.filter(F.contains("_haystack", "_needle")).select(
        *terms.columns, *texts.columns
    )
