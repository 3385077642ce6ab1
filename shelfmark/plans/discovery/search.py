"""Batch execution of saved searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.vectors import is_valid_vector
from shelfmark.operators.joins import salted_join
from shelfmark.operators.neighbours import exact_neighbours
from shelfmark.operators.ranking import SMALL_K_THRESHOLD, top_per_group
from shelfmark.operators.substring import substring_join
from shelfmark.plans.silver.catalog import explode_authors
from shelfmark.sources.scratch import materialize

DEFAULT_PAGE_SIZE = 20


def search_books(books: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the requested page of substring matches for each title search, by descending rating count."""
    page = F.greatest("page", F.lit(1)).cast("bigint")
    page_size = F.when(F.col("per_page") >= 1, F.col("per_page")).otherwise(
        DEFAULT_PAGE_SIZE
    )
    requests = searches.filter("kind = 'title'").select(
        "search_id",
        F.col("term").alias("search_query"),
        F.trim("term").alias("term"),
        ((page - 1) * page_size).alias("skipped"),
        (page * page_size).alias("last_rank"),
    )
    titles = books.select("book_id", "title", "ratings_count")

    def run_searches(batch: DataFrame, rank_limit: int) -> DataFrame:
        matches = substring_join(titles, "title", batch, "term")
        return (
            top_per_group(
                matches,
                ["search_id"],
                [F.desc_nulls_last("ratings_count"), "book_id"],
                rank_limit,
            )
            .filter("rank > skipped AND rank <= last_rank")
            .select(
                "search_id", "search_query", "rank", "book_id", "title", "ratings_count"
            )
        )

    # Only searches with deep pagination need a full sort of their matches.
    is_deep = F.col("last_rank") > SMALL_K_THRESHOLD
    max_shallow_rank, max_rank = requests.agg(
        F.max(F.when(~is_deep, F.col("last_rank"))), F.max("last_rank")
    ).first()
    results = run_searches(requests.filter(~is_deep), max_shallow_rank or 1)
    return (
        results
        if max_rank == max_shallow_rank
        else results.union(run_searches(requests.filter(is_deep), max_rank))
    )


def author_lookup(
    authors: DataFrame, books: DataFrame, searches: DataFrame
) -> DataFrame:
    """Return one row per author search, matching author and book. Authors without books appear once per search."""
    requests = searches.filter("kind = 'author'").select(
        "search_id", F.trim("term").alias("term")
    )
    matches = materialize(
        substring_join(
            authors.select("author_id", "name"), "name", requests, "term"
        ).drop("term")
    )
    book_authors = explode_authors(books).select("author_id", "book_id", "title")
    with_books = salted_join(book_authors, matches, "author_id", "book_id")
    without_books = matches.join(
        book_authors.select("author_id").distinct(), "author_id", "left_anti"
    )
    results = with_books.unionByName(without_books, allowMissingColumns=True)
    return results.select("search_id", "author_id", "name", "book_id", "title")


def semantic_search(vectors: DataFrame, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` nearest books for each semantic search by cosine similarity of their embeddings."""
    queries = select_valid_vectors(searches.filter("kind = 'semantic'"), "search_id")
    neighbours = exact_neighbours(queries, select_valid_vectors(vectors, "book_id"), k)
    return neighbours.selectExpr(
        "id AS search_id", "rank", "neighbour AS book_id", "cosine"
    )


def select_valid_vectors(df: DataFrame, id_col: str) -> DataFrame:
    """Select rows with a valid, non-zero ``embedding`` as ``id`` and ``vector`` columns."""
    return df.filter(is_valid_vector("embedding")).select(
        F.col(id_col).alias("id"), F.col("embedding").alias("vector")
    )
