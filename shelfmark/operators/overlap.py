"""Exact top-k set similarity join for items with shared members, such as books with shared readers."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.joins import salted_join
from shelfmark.operators.kernels import best_overlaps
from shelfmark.operators.ranking import top_per_group
from shelfmark.operators.tiles import search_in_blocks
from shelfmark.schemas import BIGINT, struct_of
from shelfmark.session import task_count
from shelfmark.sources.scratch import materialize

PROLIFIC_THRESHOLD = 256
DOMINANT_SHARE = 1 / 32
PROFILES_PER_TILE = 4096
# Items above this size never have their members collected in a single task.
LARGEST_GATHERED = 10_000


def top_overlaps(
    memberships: DataFrame,
    k: int,
    prolific_threshold: int = PROLIFIC_THRESHOLD,
    dominant_share: float = DOMINANT_SHARE,
) -> DataFrame:
    """Find the top ``k`` overlapping items for each item, given ``item, member`` rows.

    Returns ``item``, ``size``, ``other``, ``other_size``, ``shared``, ``jaccard`` and a ``rank`` by
    Jaccard similarity, shared member count and ``other``. All members are counted, so the result is exact.

    A candidate pair only needs to be generated by its least active shared member; the others are counted
    afterwards. A regular member emits all its items as candidates, which costs at most
    ``prolific_threshold`` pairs per row. A prolific member emits only items that could reach a top
    ``k`` (see :func:`_find_prunable_memberships`). Members in more than ``dominant_share`` of all items
    skip the self-join and together add ``k`` pairs per item (see :func:`_top_k_by_dominant_members`).
    """
    deduplicated = materialize(memberships.select("item", "member").distinct())
    item_sizes = deduplicated.groupBy("item").agg(F.count("*").alias("size"))
    member_activity = (
        deduplicated.groupBy("member")
        .agg(F.count("*").alias("activity"))
        .filter("activity > 1")
    )
    with_sizes = salted_join(deduplicated, item_sizes, "item", "member")
    enriched = materialize(
        salted_join(
            with_sizes, member_activity, "member", "item", count_in=deduplicated
        )
    )

    prolific = enriched.filter(F.col("activity") > prolific_threshold)
    if prolific.isEmpty():
        return _top_k_by_jaccard(
            _count_meetings(enriched, enriched, prolific_threshold), k
        )

    is_dominant = F.col("activity") > max(
        prolific_threshold, dominant_share * item_sizes.count()
    )
    dominant = enriched.filter(is_dominant)
    pruned = materialize(
        _find_prunable_memberships(prolific, k)
        .filter(~is_dominant)
        .unionByName(dominant)
        .select("member", "item")
    )
    candidates = enriched.join(pruned, ["member", "item"], "left_anti")
    cooccurrences = _count_meetings(
        enriched.filter(~is_dominant), candidates, prolific_threshold
    )
    pairs = _summed(
        cooccurrences.unionByName(
            _top_k_by_dominant_members(dominant, k).withColumn("shared", F.lit(0))
        )
    )
    return _top_k_by_jaccard(
        _add_pruned_overlap_counts(materialize(pairs), pruned, prolific), k
    )


def _top_k_by_jaccard(pairs: DataFrame, k: int) -> DataFrame:
    scored = pairs.withColumn(
        "jaccard", F.expr("shared / (size + other_size - shared)")
    )
    return top_per_group(
        scored, ["item"], [F.desc("jaccard"), F.desc("shared"), "other"], k
    )


def _find_prunable_memberships(prolific: DataFrame, k: int) -> DataFrame:
    """Return the memberships that candidate generation can skip without losing a top-``k`` pair.

    Group a member's items by their set of more active members. When that member is a pair's least
    active shared member, every item in the group has the same overlap with the other side of the pair,
    so they rank by size and id alone, and only the first ``k + 1`` can reach the top ``k``.
    """
    eligible = prolific.filter(F.col("size") <= LARGEST_GATHERED)
    activity_window = Window.partitionBy("item").orderBy(F.desc("activity"), "member")
    with_prefix_hash = eligible.withColumn(
        "company", F.bit_xor(F.xxhash64("member")).over(activity_window)
    )
    top_items = top_per_group(
        with_prefix_hash, ["member", "company"], ["size", "item"], k + 1
    )
    return eligible.join(top_items, ["member", "item"], "left_anti")


def _top_k_by_dominant_members(dominant: DataFrame, k: int) -> DataFrame:
    """Return each item's top matches by dominant members only, covering all top pairs that share no other member.

    Dominant members are few, so an item's *profile* (its size and dominant members) is short and overlaps are
    small matrix products. Each distinct profile is queried once, and only its first ``k + 1`` items are candidates.
    """
    items = dominant.groupBy("item", "size").agg(
        F.sort_array(F.collect_list("member")).alias("members")
    )
    items = materialize(
        items.select("item", F.struct("size", "members").alias("profile"))
    )
    candidates = top_per_group(items, ["profile"], ["item"], k + 1)
    candidates = materialize(candidates.selectExpr("item AS id", "profile.*", "rank"))
    queries = candidates.filter("rank = 1")
    item_type = items.schema["item"].dataType
    schema = struct_of(
        item=item_type, other=item_type, other_size=BIGINT, shared=BIGINT
    )
    matches = search_in_blocks(
        queries, candidates, partial(best_overlaps, k=k + 1), schema, PROFILES_PER_TILE
    )
    top_matches = _top_k_by_jaccard(
        matches.join(queries.selectExpr("id AS item", "size", "members"), "item"), k + 1
    )
    profile_matches = top_matches.select(
        F.struct("size", "members").alias("profile"), "other", "other_size"
    )
    pairs = salted_join(items, profile_matches, "profile", "item").filter(
        "item != other"
    )
    return pairs.select("item", "profile.size", "other", "other_size")


def _count_meetings(
    rows: DataFrame, offered: DataFrame, items_per_tile: int
) -> DataFrame:
    """Count shared members between items in ``rows`` and ``offered``. Active members are tiled to limit skew."""
    num_partitions = task_count(rows.sparkSession)
    num_tiles = F.least(
        F.ceil(F.col("activity") / items_per_tile), F.lit(4 * num_partitions)
    )
    salted = rows.select(
        "member", F.pmod(F.xxhash64("item"), num_tiles).alias("tile"), "item", "size"
    )
    replicated = offered.select(
        "member", F.explode(F.sequence(F.lit(0), num_tiles - 1)), "item", "size"
    )
    return (
        salted.repartition(num_partitions, "member", "tile")
        .join(
            replicated.toDF("member", "tile", "other", "other_size"), ["member", "tile"]
        )
        .filter("item != other")
        .groupBy("item", "size", "other", "other_size")
        .agg(F.count("*").alias("shared"))
    )


def _add_pruned_overlap_counts(
    pairs: DataFrame, pruned: DataFrame, prolific: DataFrame
) -> DataFrame:
    """Add the shared members pruned during candidate generation to each pair's count."""
    with_pruned = salted_join(
        pairs, pruned.withColumnRenamed("item", "other"), "other", "item"
    )
    missing_counts = (
        with_pruned.join(prolific, ["member", "item"], "left_semi")
        .withColumn("shared", F.lit(1))
        .drop("member")
    )
    return _summed(pairs.unionByName(missing_counts))


def _summed(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item", "size", "other", "other_size").agg(
        F.sum("shared").alias("shared")
    )
