"""Pre-aggregated Gold tables.

Reviews are aggregated per book before any join. This avoids join skew from bestsellers and
prevents double-counting a review within a group.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.times import utc_date, utc_month
from shelfmark.operators.hierarchy import ancestor_pairs
from shelfmark.operators.joins import salted_join

UNKNOWN = "unknown"


def aggregate_rating_totals(reviews: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the count of rated ``reviews`` and their ``star_sum`` per key. Both measures are additive."""
    rated = reviews.filter("rating IS NOT NULL")
    return rated.groupBy(*keys).agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("star_sum")
    )


def genre_rating_over_time(
    reviews: DataFrame, books: DataFrame, genres: DataFrame, links: DataFrame
) -> DataFrame:
    """Compute review count, reviewed book count and mean rating per genre and month, for known books and genres."""
    monthly = aggregate_rating_totals(
        reviews.filter("created_at IS NOT NULL"),
        "book_id",
        utc_month("created_at").alias("month"),
    )
    valid_links = links.join(books.select("book_id").distinct(), "book_id", "left_semi")
    return (
        monthly.join(valid_links, "book_id")
        .groupBy("genre_id", "month")
        .agg(F.count("*").alias("books"), *_review_measures())
        .join(genres.selectExpr("genre_id", "name AS genre_name"), "genre_id")
        .select("genre_id", "genre_name", "month", "reviews", "books", "mean_stars")
    )


def review_metrics_cube(
    reviews: DataFrame, books: DataFrame, links: DataFrame
) -> DataFrame:
    """Build a cube of review count and mean rating by quarter, genre and language; null marks a subtotal.

    A book can have several genres, so the measures are not additive across genres. Each book is
    therefore added once more with a null genre, and only the other two dimensions are cubed.
    """
    quarter_label = F.format_string("%04d-Q%d", F.year("start"), F.quarter("start"))
    book_totals = (
        aggregate_rating_totals(
            reviews,
            "book_id",
            F.trunc(utc_date("created_at"), "quarter").alias("start"),
        )
        .join(books.select("book_id", "language_code"), "book_id", "left")
        .withColumn("quarter", F.when(F.col("start").isNotNull(), quarter_label))
        .fillna(UNKNOWN, ["quarter", "language_code"])
    )
    grouping_sets = [
        ["genre_id", "quarter", "language_code"],
        ["genre_id", "quarter"],
        ["genre_id", "language_code"],
        ["genre_id"],
    ]
    return (
        book_totals.join(links, "book_id", "left")
        .fillna(UNKNOWN, ["genre_id"])
        .unionByName(book_totals, allowMissingColumns=True)
        .groupingSets(grouping_sets, "quarter", "genre_id", "language_code")
        .agg(*_review_measures())
    )


def genre_tree_rollup(
    genres: DataFrame, links: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Roll up book and review metrics over each genre's subtree, counting each book once per subtree."""
    ancestors = ancestor_pairs(
        genres.selectExpr("genre_id AS id", "parent_id AS parent")
    ).toDF("genre_id", "head")
    subtree_books = (
        salted_join(links, ancestors, "genre_id", "book_id")
        .select("head", "book_id")
        .distinct()
    )
    totals = (
        subtree_books.join(
            aggregate_rating_totals(reviews, "book_id"), "book_id", "left"
        )
        .groupBy("head")
        .agg(F.count("*").alias("books"), *_review_measures())
    )
    return (
        ancestors.groupBy("head")
        .agg(F.count("*").alias("family_size"))
        .join(totals, "head", "left")
        .fillna(0, ["books", "reviews"])
        .withColumnRenamed("head", "genre_id")
    )


def _review_measures() -> list[Column]:
    return [
        F.sum("reviews").alias("reviews"),
        (F.sum("star_sum") / F.sum("reviews")).alias("mean_stars"),
    ]
