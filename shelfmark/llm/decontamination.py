"""Detect benchmark contamination in training documents using only built-in DataFrame functions.

A short item embedded in a long document has a very low Jaccard similarity with it, so the metric is
*containment*: the fraction of the item's word shingles that appear in the document.

1. Items are bucketed by size, in powers of two. Each item gets a bottom-k MinHash sketch, where k
   exceeds the number of shingles that the largest item in its bucket can miss and still match.
2. Each document's shingle hashes are looked up in the sketches of the buckets that it is large enough
   to contain. An item is a candidate if its missing sketch hashes do not exceed the misses allowed
   for the whole item. There are therefore no false negatives, regardless of document length.
3. Candidates are verified by computing exact containment on the shingle strings.

A fixed-size Bloom filter is applied before each lookup. Even if the benchmark is too large to
broadcast, only the corpus shingles that might appear in it are shuffled.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.frames import select_id_and_text, deduplicate_by_id
from shelfmark.operators.joins import broadcast_if_small, salted_join
from shelfmark.sources.scratch import materialize

SHINGLE_WORDS = 5
CONTAINMENT_THRESHOLD = 0.8
# Minimum sketch matches for a candidate, so a single common phrase is not enough.
MIN_MATCHES = 3
# Number of 64-bit Bloom filter slots. Each hash sets three bits in one slot, selected by its top 18 bits.
FILTER_SLOTS = 2**20
_BIT_FIELDS = (46, 52, 58)
_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"


def find_contained_items(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return ``doc_id, item_id, containment`` for each pair with a containment of at least ``threshold``.

    Words are lowercased runs of letters and digits. An item with fewer than ``shingle_size`` words is too
    short to indicate contamination in a longer text, so it only matches documents with exactly those
    words. Texts that are null or have no words never match, and long texts are not truncated. Rows with a
    null ID are dropped. For duplicate document IDs, the lexicographically greatest text is used. Items
    sharing an ID are variants of one item, and the highest containment is reported. Other columns are
    ignored, and empty input produces no matches.
    """
    return _find_matches(
        deduplicate_by_id(select_id_and_text(documents)), items, shingle_size, threshold
    )


def score_contamination(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Summarize :func:`find_contained_items` per document: ``contaminated``, ``n_items``, max ``containment`` or 0."""
    texts = deduplicate_by_id(select_id_and_text(documents))
    matches = _find_matches(texts, items, shingle_size, threshold).groupBy("doc_id")
    matches = matches.agg(
        F.count("*").alias("n_items"), F.max("containment").alias("containment")
    )
    report = (
        texts.select("doc_id")
        .join(matches, "doc_id", "left")
        .fillna(0, ["n_items", "containment"])
    )
    return report.select(
        "doc_id", (F.col("n_items") > 0).alias("contaminated"), "n_items", "containment"
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    threshold: float = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return the documents with no match in :func:`find_contained_items`, preserving all columns."""
    documents = deduplicate_by_id(documents)
    contaminated_ids = materialize(
        _find_matches(
            select_id_and_text(documents), items, shingle_size, threshold
        ).select("doc_id")
    )
    return documents.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def _find_matches(
    texts: DataFrame, items: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    min_fraction = Fraction(threshold).limit_denominator(10_000)
    if not 0 < min_fraction <= 1:
        raise ValueError(f"containment must lie in (0, 1], not at {threshold}")
    shingles = materialize(_item_shingles(items, shingle_size))
    candidates = materialize(
        _candidates(
            texts, materialize(_build_sketches(shingles, min_fraction)), shingle_size
        )
    )

    candidate_docs = texts.join(
        broadcast_if_small(candidates.select("doc_id")), "doc_id", "left_semi"
    )
    doc_shingles = _apply_bloom_filter(
        _explode_shingles(candidate_docs, shingle_size), shingles
    )
    expected_shingles = salted_join(candidates, shingles, "wording", "doc_id")
    overlap = expected_shingles.join(
        doc_shingles, ["doc_id", "shingle"], "left_semi"
    ).groupBy("doc_id", "item_id", "wording", "size")
    verified = overlap.count().filter(
        F.col("count")
        >= F.col("size") - _max_missing_shingles(F.col("size"), min_fraction)
    )
    return verified.groupBy("doc_id", "item_id").agg(
        F.max(F.col("count") / F.col("size")).alias("containment")
    )


def _explode_shingles(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Explode ``text`` into one row per ``shingle``, with its ``hash`` and the text's shingle count (``places``)."""
    keys = [name for name in texts.columns if name != "text"]
    tokenized = texts.select(
        *keys, F.array_remove(F.split(F.lower("text"), _SEPARATORS), "").alias("words")
    )
    num_shingles = F.greatest(F.size("words") - (shingle_size - 1), F.lit(1))
    exploded = tokenized.withColumn(
        "place",
        F.explode(F.when(F.size("words") > 0, F.sequence(F.lit(0), num_shingles - 1))),
    )
    word_cols = [
        F.get("words", F.col("place") + offset) for offset in range(shingle_size)
    ]
    return exploded.select(
        *keys,
        num_shingles.alias("places"),
        F.concat_ws(" ", *word_cols).alias("shingle"),
        F.xxhash64(*word_cols).alias("hash"),
    )


def _item_shingles(items: DataFrame, shingle_size: int) -> DataFrame:
    """Return the distinct shingles of each item variant, with their count (``size``) and ``rank`` by hash."""
    variants = items.filter(F.col("item_id").isNotNull())
    variants = variants.select(
        "item_id", F.xxhash64("item_id", "text").alias("wording"), "text"
    )
    shingles = (
        _explode_shingles(variants, shingle_size)
        .drop("places")
        .repartition("wording")
        .distinct()
    )
    window = Window.partitionBy("wording")
    return shingles.withColumns(
        {
            "size": F.count("*").over(window),
            "rank": F.row_number().over(window.orderBy("hash")),
        }
    )


def _build_sketches(shingles: DataFrame, min_fraction: Fraction) -> DataFrame:
    """Build a bottom-k MinHash sketch for each item variant.

    ``needed`` is the required number of hash matches, and ``fewest`` the minimum shingle count of a matching document.
    """
    size = F.col("size")
    bucket_min = F.pow(2, F.length(F.bin(size)) - 1).cast("long")
    sketch_size = F.least(
        size, _max_missing_shingles(2 * bucket_min - 1, min_fraction) + MIN_MATCHES
    )
    required_matches = sketch_size - _max_missing_shingles(size, min_fraction)
    min_doc_size = bucket_min - _max_missing_shingles(bucket_min, min_fraction)
    sketches = shingles.filter(F.col("rank") <= sketch_size)
    return sketches.select(
        "hash",
        "wording",
        "rank",
        required_matches.alias("needed"),
        min_doc_size.alias("fewest"),
    )


def _candidates(texts: DataFrame, sketches: DataFrame, shingle_size: int) -> DataFrame:
    probes = materialize(
        _apply_bloom_filter(
            _explode_shingles(texts, shingle_size).drop("shingle"), sketches
        )
    )
    hits = salted_join(probes, sketches, "hash", "doc_id").filter("places >= fewest")
    match_counts = hits.groupBy("doc_id", "wording", "needed").agg(
        F.size(F.collect_set("rank")).alias("matched")
    )
    return match_counts.filter("matched >= needed").select("doc_id", "wording")


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` is in ``build_df``, plus false positives. Broadcasts at most ``FILTER_SLOTS`` rows."""
    slot = F.pmod("hash", F.lit(FILTER_SLOTS))
    bitmask = reduce(
        Column.bitwiseOR,
        (F.expr(f"shiftleft(1L, int(hash >> {shift} & 63))") for shift in _BIT_FIELDS),
    )
    bloom_filter = build_df.groupBy(slot.alias("slot")).agg(
        F.bit_or(bitmask).alias("set_bits")
    )
    might_contain = (slot == F.col("slot")) & (
        bitmask.bitwiseAND(F.col("set_bits")) == bitmask
    )
    return probe_df.join(F.broadcast(bloom_filter), might_contain).select(
        *probe_df.columns
    )


def _max_missing_shingles(size: Column, min_fraction: Fraction) -> Column:
    """Return how many of an item's ``size`` shingles a document can miss and still meet the containment threshold."""
    return F.floor(
        size
        * (min_fraction.denominator - min_fraction.numerator)
        / min_fraction.denominator
    )
