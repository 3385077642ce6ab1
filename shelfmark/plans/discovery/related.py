"""Find related books by reader overlap, embedding similarity or shared ISBNs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.isbn import matching_code
from shelfmark.operators.components import connected_components_by_label
from shelfmark.operators.joins import salted_join
from shelfmark.operators.neighbours import approximate_neighbours
from shelfmark.operators.overlap import top_overlaps
from shelfmark.plans.discovery.search import select_valid_vectors
from shelfmark.sources.scratch import materialize

MIN_LIKED_RATING = 4


def similar_books(reviews: DataFrame, k: int = 10) -> DataFrame:
    """Return each book's exact top ``k`` matches by Jaccard similarity of the users who liked them."""
    likes = reviews.filter(F.col("rating") >= MIN_LIKED_RATING).selectExpr(
        "book_id AS item", "user_id AS member"
    )
    return top_overlaps(likes.dropna(), k).selectExpr(
        "item AS book_id",
        "rank",
        "other AS similar_book_id",
        "shared AS shared_fans",
        "jaccard",
    )


def nearest_books(vectors: DataFrame, k: int = 10) -> DataFrame:
    """Return each book's ``k`` approximate nearest neighbours by cosine similarity, excluding itself."""
    neighbours = approximate_neighbours(select_valid_vectors(vectors, "book_id"), k)
    return neighbours.selectExpr(
        "id AS book_id", "neighbour AS similar_book_id", "rank", "cosine"
    )


def duplicate_groups(books: DataFrame) -> DataFrame:
    """Group books into connected components by shared ISBN, using the smallest book id as ``group_id``."""
    isbn_codes = F.array(matching_code("isbn"), matching_code("isbn13")).alias("codes")
    listings = materialize(books.select("book_id", isbn_codes))
    node_labels = listings.selectExpr(
        "book_id AS node", "explode(codes) AS label"
    ).filter("label IS NOT NULL")
    non_roots = connected_components_by_label(node_labels).toDF("book_id", "group_id")
    group_sizes = non_roots.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = listings.join(non_roots, "book_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "book_id")
    )
    with_sizes = salted_join(
        grouped, group_sizes, "group_id", "book_id", "left", count_in=non_roots
    )
    return with_sizes.fillna({"group_size": 1}).select(
        "book_id", "group_id", "group_size"
    )
