"""Analytics queries on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shelfmark.plans.insights import authors, genres, reviews
from shelfmark.plans.reporting_date import AS_OF
from shelfmark.plans.silver.catalog import current, genre_links


def top_books_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten top-rated books among those with at least 1,000 ratings."""
    books = current(spark, data_dir, "books")
    known_genres = current(spark, data_dir, "genres")
    return genres.top_books_by_genre(books, known_genres, genre_links(spark, data_dir))


def genre_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of one- to five-star reviews for each genre."""
    return genres.rating_distribution(
        current(spark, data_dir, "reviews"), genre_links(spark, data_dir)
    )


def genre_popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's monthly review count, rank and month-over-month change."""
    return genres.popularity_trend(
        current(spark, data_dir, "reviews"), genre_links(spark, data_dir)
    )


def approx_genre_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct readers of each genre, per month and overall."""
    return genres.estimate_audience(
        current(spark, data_dir, "reviews"), genre_links(spark, data_dir)
    )


def author_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's book count per year, with a running total."""
    return authors.author_timeline(current(spark, data_dir, "books"))


def author_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return book, rating and review metrics for each author."""
    return authors.author_performance(
        current(spark, data_dir, "authors"),
        current(spark, data_dir, "books"),
        current(spark, data_dir, "reviews"),
    )


def publisher_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each publisher's title count, mean rating and share of all ratings."""
    return authors.publisher_stats(current(spark, data_dir, "books"))


def trending_books(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 20 books whose review count grew most in the last 30 days compared with the previous 30."""
    return reviews.trending_books(
        current(spark, data_dir, "reviews"), current(spark, data_dir, "books"), as_of
    )


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each book's negative, neutral and positive reviews, based on star rating."""
    return reviews.sentiment(current(spark, data_dir, "reviews"))


def review_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each book's review count, total likes and share of reviews with text."""
    return reviews.engagement(current(spark, data_dir, "reviews"))


def review_length_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact review length statistics for each star rating."""
    return reviews.length_stats(current(spark, data_dir, "reviews"))


def approx_review_length_by_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review length quantiles for every book, including heavily reviewed ones."""
    return reviews.estimate_lengths_by_book(current(spark, data_dir, "reviews"))


def review_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review count and mean rating by month of the year and by weekday."""
    return reviews.seasonality(current(spark, data_dir, "reviews"))


def rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily mean rating and the seven-day rolling mean."""
    return reviews.rating_trend(current(spark, data_dir, "reviews"))


def reader_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reader's review count, distinct book count, active days and mean rating."""
    return reviews.reader_profiles(current(spark, data_dir, "reviews"))
