"""Analytics on current reviews: per book, per reader and over time."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.numbers import summand
from shelfmark.functions.times import utc_date
from shelfmark.operators.ranking import top_rows
from shelfmark.plans.gold.aggregates import aggregate_rating_totals

NEUTRAL_STARS = 3
# At this accuracy, a quantile sketch's rank error is at most 0.1% of the group's row count.
QUANTILE_ACCURACY = 1000


def trending_books(
    reviews: DataFrame, books: DataFrame, as_of: datetime, days: int = 30, k: int = 20
) -> DataFrame:
    """Return the top ``k`` books by review count growth in the ``days`` before ``as_of`` versus the prior period."""
    recent_start = as_of.astimezone(UTC) - timedelta(days=days)
    created_at = F.col("created_at")
    gains = (
        reviews.filter(
            (created_at >= recent_start - timedelta(days=days)) & (created_at < as_of)
        )
        .groupBy("book_id")
        .agg(
            F.count_if(created_at >= recent_start).alias("recent_reviews"),
            F.count_if(created_at < recent_start).alias("previous_reviews"),
        )
        .withColumn("gain", F.expr("recent_reviews - previous_reviews"))
        .filter("gain > 0")
    )
    return top_rows(
        books.select("book_id", "title").join(gains, "book_id"),
        [F.desc("gain"), "book_id"],
        k,
    )


def sentiment(reviews: DataFrame) -> DataFrame:
    """Count each book's negative, neutral and positive reviews (below, at and above three stars)."""
    rating = F.col("rating")
    positive_count = F.count_if(rating > NEUTRAL_STARS)
    return (
        reviews.filter("book_id IS NOT NULL AND rating IS NOT NULL")
        .groupBy("book_id")
        .agg(
            F.count_if(rating < NEUTRAL_STARS).alias("negative"),
            F.count_if(rating == NEUTRAL_STARS).alias("neutral"),
            positive_count.alias("positive"),
            (positive_count / F.count("*")).alias("positive_share"),
        )
    )


def engagement(reviews: DataFrame) -> DataFrame:
    """Return each book's review count, total likes, and the count and share of reviews with text."""
    return (
        reviews.filter("book_id IS NOT NULL")
        .groupBy("book_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum(summand("likes_count")).alias("likes"),
            F.count_if("has_text").alias("reviews_with_text"),
        )
        .withColumn("text_share", F.expr("reviews_with_text / reviews"))
    )


def length_stats(reviews: DataFrame) -> DataFrame:
    """Return the mean, exact median and exact 90th percentile of review length per star rating.

    Percentiles are computed from a histogram of lengths, whose size is bounded by the maximum review
    length rather than the number of reviews.
    """
    valid_reviews = reviews.filter("rating IS NOT NULL AND review_length IS NOT NULL")
    histogram = valid_reviews.groupBy(
        F.col("rating").alias("stars"), "review_length"
    ).count()
    return (
        histogram.groupBy("stars")
        .agg(
            F.sum("count").alias("reviews"),
            F.expr("sum(review_length * count) / sum(count)").alias("mean_length"),
            F.percentile("review_length", [0.5, 0.9], F.col("count")).alias(
                "quantiles"
            ),
        )
        .selectExpr(
            "stars",
            "reviews",
            "mean_length",
            "quantiles[0] AS median_length",
            "quantiles[1] AS p90_length",
        )
    )


def estimate_lengths_by_book(
    reviews: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Estimate the p50, p90 and p99 length of each book's non-empty reviews using mergeable sketches."""
    quantiles = F.percentile_approx("review_length", [0.5, 0.9, 0.99], accuracy)
    return (
        reviews.filter("book_id IS NOT NULL AND review_length > 0")
        .groupBy("book_id")
        .agg(F.count("*").alias("reviews"), quantiles.alias("lengths"))
        .selectExpr(
            "book_id",
            "reviews",
            "lengths[0] AS p50_length",
            "lengths[1] AS p90_length",
            "lengths[2] AS p99_length",
        )
    )


def seasonality(reviews: DataFrame) -> DataFrame:
    """Return the rated review count and mean rating by month of the year and by weekday (Monday = 1)."""
    periods = "stack(2, 'month', month(review_date), 'weekday', weekday(review_date) + 1) AS (period_type, period)"
    return (
        _daily_totals(reviews)
        .selectExpr("reviews", "star_sum", periods)
        .groupBy("period_type", "period")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.expr("sum(star_sum) / sum(reviews)").alias("mean_stars"),
        )
    )


def rating_trend(reviews: DataFrame) -> DataFrame:
    """Return each day's mean rating and the rolling mean over all reviews in the seven calendar days ending on it."""
    # The window is unpartitioned, but its input has only one row per calendar day.
    rolling_window = Window.orderBy(F.unix_date("review_date")).rangeBetween(-6, 0)
    rolling_count = F.sum("reviews").over(rolling_window)
    return _daily_totals(reviews).select(
        "review_date",
        "reviews",
        F.expr("star_sum / reviews").alias("mean_stars"),
        rolling_count.alias("reviews_7d"),
        (F.sum("star_sum").over(rolling_window) / rolling_count).alias("mean_stars_7d"),
    )


def reader_profiles(reviews: DataFrame) -> DataFrame:
    """Return each reader's review, book and active day counts, first and last review times, and mean rating."""
    return (
        reviews.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("reviews"),
            F.count_distinct("book_id").alias("books"),
            F.count_distinct(utc_date("created_at")).alias("active_days"),
            F.min("created_at").alias("first_review_at"),
            F.max("created_at").alias("last_review_at"),
            F.avg("rating").alias("mean_stars"),
        )
    )


def _daily_totals(reviews: DataFrame) -> DataFrame:
    return aggregate_rating_totals(
        reviews.filter("created_at IS NOT NULL"),
        utc_date("created_at").alias("review_date"),
    )
