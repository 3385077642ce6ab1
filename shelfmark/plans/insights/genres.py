"""Analytics per genre. ``book_genres`` has one row per distinct (book, genre) pair.

Reviews are pre-aggregated per book before joining to ``book_genres``, so a bestseller is not a hot join key.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.times import utc_month
from shelfmark.operators.ranking import top_per_group
from shelfmark.plans.dashboard.books import _rating_sort_order, filter_by_min_ratings

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count below 1%.
SKETCH_PRECISION = 14


def top_books_by_genre(
    books: DataFrame,
    genres: DataFrame,
    book_genres: DataFrame,
    min_ratings: int = 1000,
    k: int = 10,
) -> DataFrame:
    """Return the ``k`` top-rated books per known genre among those with at least ``min_ratings`` ratings."""
    candidates = filter_by_min_ratings(books, min_ratings).join(book_genres, "book_id")
    return (
        top_per_group(candidates, ["genre_id"], _rating_sort_order(), k)
        .join(genres.selectExpr("genre_id", "name AS genre_name"), "genre_id")
        .select(
            "genre_id",
            "genre_name",
            "rank",
            "book_id",
            "title",
            "average_rating",
            "ratings_count",
        )
    )


def rating_distribution(reviews: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Count reviews per genre and star rating, with each rating's share of the genre total."""
    per_book = (
        reviews.filter("rating IS NOT NULL")
        .groupBy("book_id", F.col("rating").alias("stars"))
        .count()
    )
    counts = (
        per_book.join(book_genres, "book_id")
        .groupBy("genre_id", "stars")
        .agg(F.sum("count").alias("reviews"))
    )
    return counts.withColumn(
        "share",
        F.col("reviews") / F.sum("reviews").over(Window.partitionBy("genre_id")),
    )


def popularity_trend(reviews: DataFrame, book_genres: DataFrame) -> DataFrame:
    """Count reviews per genre and month, with the genre's monthly rank and month-over-month change."""
    dated_reviews = reviews.filter("created_at IS NOT NULL")
    per_book = dated_reviews.groupBy(
        "book_id", utc_month("created_at").alias("month")
    ).count()
    monthly = (
        per_book.join(book_genres, "book_id")
        .groupBy("genre_id", "month")
        .agg(F.sum("count").alias("reviews"))
    )
    genre_window = Window.partitionBy("genre_id").orderBy("month")
    is_consecutive_month = F.lag("month").over(genre_window) == F.add_months(
        "month", -1
    )
    previous_month_reviews = F.when(
        is_consecutive_month, F.lag("reviews").over(genre_window)
    ).otherwise(0)
    return monthly.withColumns(
        {
            "rank": F.rank().over(
                Window.partitionBy("month").orderBy(F.desc("reviews"))
            ),
            "review_change": F.col("reviews") - previous_month_reviews,
        }
    )


def estimate_audience(
    reviews: DataFrame, book_genres: DataFrame, precision: int = SKETCH_PRECISION
) -> DataFrame:
    """Return exact review counts and approximate distinct readers per genre, by month and for ``all`` months.

    HyperLogLog sketches are built once per book and month and then rolled up, so no stage
    shuffles or holds a list of readers.
    """
    valid_reviews = reviews.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    per_book = valid_reviews.groupBy(
        "book_id", utc_month("created_at").alias("month")
    ).agg(
        F.count("*").alias("reviews"),
        F.hll_sketch_agg(F.xxhash64("user_id"), precision).alias("sketch"),
    )
    rollup_aggs = (
        F.sum("reviews").alias("reviews"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    return (
        per_book.join(book_genres, "book_id")
        .groupBy("genre_id", "month")
        .agg(*rollup_aggs)
        .withColumn(
            "period",
            F.explode(F.array(F.date_format("month", "yyyy-MM"), F.lit("all"))),
        )
        .groupBy("genre_id", "period")
        .agg(*rollup_aggs)
        .select(
            "genre_id",
            "period",
            "reviews",
            F.hll_sketch_estimate("sketch").alias("readers"),
        )
    )
