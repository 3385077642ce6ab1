"""Review metrics for the dashboard. Every function takes current reviews and excludes unrated ones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.times import utc_date


def rated_reviews(reviews: DataFrame, limit: int | None = None) -> DataFrame:
    """Return all rated reviews, or the first ``limit`` by id for clients that need a bounded result."""
    rated = reviews.filter("rating IS NOT NULL").select(
        "review_id",
        "book_id",
        "rating",
        "review_length",
        "review_category",
        "created_at",
        "likes_count",
    )
    return rated if limit is None else rated.orderBy("review_id").limit(limit)


def star_distribution(reviews: DataFrame) -> DataFrame:
    counts = (
        rated_reviews(reviews)
        .groupBy(F.col("rating").alias("stars"))
        .agg(F.count("*").alias("reviews"))
    )
    return counts.orderBy("stars")


def category_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per length category, sorted by category name."""
    return _count_by_category(reviews).orderBy("review_category")


def category_share(reviews: DataFrame) -> DataFrame:
    """Rank length categories by review count, with their shares. The global windows process at most four rows."""
    return _count_by_category(reviews).select(
        F.row_number()
        .over(Window.orderBy(F.desc("reviews"), "review_category"))
        .alias("rank"),
        "review_category",
        "reviews",
        (F.col("reviews") / F.sum("reviews").over(Window.partitionBy())).alias("share"),
    )


def daily_activity(reviews: DataFrame, days: int = 30) -> DataFrame:
    """Count reviews per day for the latest ``days`` dates with activity, oldest first."""
    return (
        rated_reviews(reviews)
        .filter("created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("review_date"))
        .agg(F.count("*").alias("reviews"))
        .orderBy(F.desc("review_date"))
        .limit(days)
        .orderBy("review_date")
    )


def _count_by_category(reviews: DataFrame) -> DataFrame:
    return (
        rated_reviews(reviews)
        .groupBy("review_category")
        .agg(F.count("*").alias("reviews"))
    )
