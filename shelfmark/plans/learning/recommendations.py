"""Recommend unread books using clusters derived from users' likes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.operators.communities import item_communities
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ranking import number_rows, top_per_group
from shelfmark.plans.discovery.related import MIN_LIKED_RATING
from shelfmark.sources.scratch import materialize

NUM_CLUSTERS = 48
# Weight of each of a user's likes in a cluster, relative to global popularity.
CLUSTER_WEIGHT = 0.08
RANKS_PER_ROW = 1024
_ALL_BOOKS = -1


def recommend_books(
    reviews: DataFrame, k: int = 10, num_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """For each user with at least one like, return the top ``k`` liked books that they have not reviewed.

    Books liked by the same users form a cluster. A book's ``score`` is its share of all likes plus a
    weighted share of its cluster's likes for each like the user gave in that cluster. The ranking within
    a cluster is therefore the same for all users. Each ranking is read deep enough to cover ``k`` unread
    books, which gives the exact top ``k`` at a cost that scales with the number of reviews.
    """
    history = materialize(
        reviews.filter("user_id IS NOT NULL AND book_id IS NOT NULL")
        .groupBy("user_id", "book_id")
        .agg(F.bool_or(F.col("rating") >= MIN_LIKED_RATING).alias("liked"))
    )
    likes = history.filter("liked").selectExpr("book_id AS item", "user_id AS member")
    book_clusters = item_communities(likes, num_clusters).selectExpr(
        "item AS book_id",
        "size AS fans",
        f"explode(array(community, {_ALL_BOOKS})) AS chart",
    )
    rankings = number_rows(
        book_clusters, [F.desc("fans"), "book_id"], "place", keys=["chart"]
    )
    rankings = rankings.select(
        F.struct("chart", "place").alias("entry"), "book_id", "fans"
    )
    candidates = salted_join(
        _select_candidate_ranks(history, book_clusters, k), rankings, "entry", "user_id"
    )
    unread = (
        candidates.selectExpr("user_id", "book_id", "fans * worth AS score")
        .unionByName(
            history.selectExpr("user_id", "book_id", "true AS read"),
            allowMissingColumns=True,
        )
        .groupBy("user_id", "book_id")
        .agg(F.max("score").alias("score"), F.count("read").alias("read"))
        .filter("read = 0")
    )
    ranked = top_per_group(unread, ["user_id"], [F.desc("score"), "book_id"], k)
    return ranked.select("user_id", "rank", "book_id", "score")


def _select_candidate_ranks(
    history: DataFrame, book_clusters: DataFrame, k: int
) -> DataFrame:
    """Return the top ranks of each ranking in which a user liked a book, with the per-like weight as ``worth``."""
    user_clusters = (
        salted_join(history, book_clusters, "book_id", "user_id")
        .groupBy("user_id", "chart")
        .agg((F.count("*") + k).alias("depth"), F.count_if("liked").alias("likes"))
        .filter("likes > 0")
    )
    # One row per cluster, so this is small enough to broadcast.
    totals = F.broadcast(
        book_clusters.groupBy("chart").agg(F.sum("fans").alias("total"))
    )
    weight = F.when(F.col("chart") == _ALL_BOOKS, 1).otherwise(
        F.col("likes") * CLUSTER_WEIGHT
    ) / F.col("total")
    return (
        materialize(user_clusters.join(totals, "chart").withColumn("worth", weight))
        .withColumn("start", F.expr(f"explode(sequence(1, depth, {RANKS_PER_ROW}))"))
        .repartition("user_id", "chart", "start")
        .withColumn(
            "place",
            F.expr(
                f"explode(sequence(start, least(start + {RANKS_PER_ROW - 1}, depth)))"
            ),
        )
        .select("user_id", "worth", F.struct("chart", "place").alias("entry"))
    )
