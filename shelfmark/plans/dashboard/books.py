"""Book metrics for the dashboard. Every function takes current books and breaks ties on ``book_id``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.numbers import RATING_RANGE
from shelfmark.operators.ranking import top_per_group, top_rows

# Default values for the dashboard filters.
DEFAULT_YEARS = (1950, 2024)
DEFAULT_MIN_RATING = 3.0
# Maps each explorer sort option to its column.
SORT_ORDERS = {
    "Highest Rated": "average_rating",
    "Most Reviews": "text_reviews_count",
    "Most Popular": "ratings_count",
    "Recent": "publication_year",
}


def passes_filters(
    years: tuple[int, int] = DEFAULT_YEARS, min_rating: float = DEFAULT_MIN_RATING
) -> Column:
    """Build the dashboard filter predicate. It is false for books with a null year or rating."""
    return (
        F.col("publication_year").between(*years)
        & (F.col("average_rating") >= min_rating)
    ).eqNullSafe(True)


def filter_books(
    books: DataFrame,
    years: tuple[int, int] = DEFAULT_YEARS,
    min_rating: float = DEFAULT_MIN_RATING,
) -> DataFrame:
    return books.filter(passes_filters(years, min_rating))


def most_rated_books(books: DataFrame, k: int = 1000) -> DataFrame:
    """Return the top ``k`` rated books by number of ratings."""
    rated = books.filter("average_rating IS NOT NULL").select(
        "book_id",
        "title",
        "average_rating",
        "ratings_count",
        "text_reviews_count",
        "publication_year",
        "language_code",
        "author_names",
        "num_pages",
    )
    return top_rows(rated, [F.desc_nulls_last("ratings_count"), "book_id"], k)


def overview_kpis(books: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return the overview KPIs as a single row. The mean rating weights all books equally."""
    totals = books.agg(
        F.count("*").alias("total_books"),
        F.avg("average_rating").alias("mean_rating"),
        F.coalesce(F.sum("ratings_count"), F.lit(0)).alias("total_ratings"),
    )
    total_reviews = reviews.agg(F.count("rating")).scalar().alias("total_reviews")
    return totals.select("total_books", total_reviews, "mean_rating", "total_ratings")


def books_by_year(books: DataFrame, min_year: int = DEFAULT_YEARS[0]) -> DataFrame:
    recent = books.filter(F.col("publication_year") >= min_year)
    return (
        recent.groupBy("publication_year")
        .agg(F.count("*").alias("books"))
        .orderBy("publication_year")
    )


def rating_histogram(books: DataFrame, bins: int = 50) -> DataFrame:
    """Count books per equal-width rating bin; the last bin includes five stars.

    Ratings are rounded to whole hundredths so floating-point error cannot move a boundary value down a bin.
    """
    low, high = RATING_RANGE
    offset_hundredths = F.round(F.col("average_rating") * 100) - low * 100
    bin_index = F.least(
        F.floor(offset_hundredths * bins / ((high - low) * 100)), F.lit(bins - 1)
    ).cast("int")
    counts = (
        books.filter("average_rating IS NOT NULL")
        .groupBy(bin_index.alias("bin"))
        .agg(F.count("*").alias("books"))
    )
    width = (high - low) / bins
    start = F.col("bin") * width + low
    return counts.select(
        "bin", start.alias("bin_low"), (start + width).alias("bin_high"), "books"
    ).orderBy("bin")


def top_languages(books: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        books.filter("language_code IS NOT NULL")
        .groupBy("language_code")
        .agg(F.count("*").alias("books"))
    )
    return top_rows(counts, [F.desc("books"), "language_code"], k)


def title_matches(term: str, regex: bool = True) -> Column:
    """Build a case-insensitive regex or substring predicate on the title. An empty term matches every book."""
    if not term:
        return F.lit(True)
    # The flags enable Unicode case-insensitive matching and make line feed the only line terminator for ".".
    return (
        F.col("title").rlike(f"(?iUd){term}")
        if regex
        else F.lower("title").contains(F.lower(F.lit(term)))
    )


def search_titles(books: DataFrame, term: str, regex: bool = True) -> DataFrame:
    return books.filter(title_matches(term, regex))


def explore_books(
    books: DataFrame,
    terms: Sequence[str],
    sort_by: Sequence[str] = tuple(SORT_ORDERS),
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` matches per title pattern and sort order, with the total match count."""
    matched_terms = F.array(
        *(F.when(title_matches(term), term) for term in dict.fromkeys(terms))
    )
    matches = books.withColumn("term", F.explode(matched_terms)).filter(
        "term IS NOT NULL"
    )
    sort_keys = (
        F.struct(
            F.lit(name).alias("sort_by"),
            F.col(SORT_ORDERS[name]).cast("double").alias("sort_value"),
        )
        for name in sort_by
    )
    entries = matches.select("term", "book_id", "title", F.inline(F.array(*sort_keys)))
    return (
        top_per_group(
            entries,
            ["term", "sort_by"],
            [F.desc_nulls_last("sort_value"), "book_id"],
            k,
        )
        .join(matches.groupBy("term").agg(F.count("*").alias("match_count")), "term")
        .select(
            "term", "sort_by", "rank", "book_id", "title", "sort_value", "match_count"
        )
    )


def book_cards(books: DataFrame) -> DataFrame:
    """Select the fields that the explorer displays for each book."""
    return books.selectExpr(
        "book_id",
        "concat(title, ' (', string(publication_year), ')') AS heading",
        "coalesce(array_join(author_names, ', '), 'Unknown') AS authors",
        "language_code",
        "num_pages",
        "average_rating",
        "ratings_count",
        "text_reviews_count",
    )


def popularity_sample(
    books: DataFrame, size: int = 500, seed: int = 0, ratings_threshold: int = 100
) -> DataFrame:
    """Sample popular books uniformly. The result is deterministic for a given seed, regardless of row order."""
    popular = books.filter(F.col("ratings_count") > ratings_threshold)
    sampled = popular.orderBy(F.xxhash64(F.lit(seed), "book_id"), "book_id").limit(size)
    return sampled.select(
        "book_id", "title", "average_rating", "ratings_count", "text_reviews_count"
    )


def _rating_sort_order() -> list[Column]:
    return [F.desc("average_rating"), F.desc("ratings_count"), F.asc("book_id")]


def filter_by_min_ratings(books: DataFrame, min_ratings: int) -> DataFrame:
    rated = books.filter(
        F.col("average_rating").isNotNull() & (F.col("ratings_count") >= min_ratings)
    )
    return rated.select("book_id", "title", "average_rating", "ratings_count")


def top_rated(books: DataFrame, min_ratings: int = 1000, k: int = 10) -> DataFrame:
    """Return the ``k`` highest-rated books among those with enough ratings for a reliable average."""
    return top_rows(filter_by_min_ratings(books, min_ratings), _rating_sort_order(), k)
