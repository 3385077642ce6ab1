"""Analytics per author and per publisher. A book's metrics are attributed in full to each co-author."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.functions.numbers import summand
from shelfmark.plans.silver.catalog import explode_authors
from shelfmark.sources.scratch import materialize


def author_timeline(books: DataFrame) -> DataFrame:
    """Count books per author and publication year, with a running total."""
    yearly_counts = (
        explode_authors(books.filter("publication_year IS NOT NULL"))
        .groupBy("author_id", "publication_year")
        .agg(F.count("*").alias("books"))
    )
    cumulative_window = Window.partitionBy("author_id").orderBy("publication_year")
    return yearly_counts.withColumn(
        "books_so_far", F.sum("books").over(cumulative_window)
    )


def author_performance(
    authors: DataFrame, books: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each author's book, rating and review counts, mean rating, and mean weighted by ``ratings_count``."""
    weight = summand("ratings_count")
    rating = F.col("average_rating")
    books_with_review_counts = books.join(
        reviews.groupBy("book_id").count(), "book_id", "left"
    )
    totals = (
        explode_authors(books_with_review_counts)
        .groupBy("author_id")
        .agg(
            F.count("*").alias("books"),
            F.avg(rating).alias("mean_rating"),
            F.try_divide(
                F.sum(rating * weight), F.sum(F.when(rating.isNotNull(), weight))
            ).alias("weighted_rating"),
            F.sum(weight).alias("total_ratings"),
            F.sum("count").alias("reviews"),
        )
    )
    author_stats = authors.select("author_id", "name").join(totals, "author_id", "left")
    return author_stats.fillna(0, ["books", "total_ratings", "reviews"])


def publisher_stats(books: DataFrame) -> DataFrame:
    """Return each publisher's title count, mean rating, total ratings and ratings share, ignoring blank publishers."""
    publishers = materialize(
        books.filter("publisher != ''")
        .groupBy("publisher")
        .agg(
            F.count("*").alias("titles"),
            F.avg("average_rating").alias("mean_rating"),
            F.sum(summand("ratings_count")).alias("total_ratings"),
        )
    )
    grand_total = publishers.agg(F.sum("total_ratings")).scalar()
    return publishers.withColumn(
        "ratings_share", F.try_divide("total_ratings", grand_total)
    )
