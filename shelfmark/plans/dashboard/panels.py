"""Build all dashboard panels for one user's settings."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from shelfmark.operators.stacking import union_with_label
from shelfmark.plans.dashboard import books, reviews
from shelfmark.plans.insights.reviews import trending_books
from shelfmark.plans.silver.catalog import Catalog
from shelfmark.session import run_concurrently
from shelfmark.sources.scratch import materialize

_BOOK_COLUMNS = ("book_id", "title", "language_code", *books.SORT_ORDERS.values())


@dataclass(frozen=True)
class DashboardSettings:
    """User settings. ``years`` and ``min_rating`` filter the book panels; ``term`` is a title search pattern."""

    now: datetime
    years: tuple[int, int] = books.DEFAULT_YEARS
    min_rating: float = books.DEFAULT_MIN_RATING
    term: str = ""
    sort_by: str = next(iter(books.SORT_ORDERS))


def dashboard_panels(catalog: Catalog, settings: DashboardSettings) -> DataFrame:
    """Return all ten panels as ``panel, item, rank, value`` rows. Current records are materialized once and reused."""
    current_dfs = catalog.current("books").select(*_BOOK_COLUMNS), catalog.current(
        "reviews"
    ).drop("review_text")
    all_books, all_reviews = run_concurrently(
        current_dfs[0].sparkSession, materialize, current_dfs
    )
    filtered_books = books.filter_books(all_books, settings.years, settings.min_rating)
    kpis = books.overview_kpis(filtered_books, all_reviews)
    panels = {
        "overview_kpis": (
            kpis.unpivot([], kpis.columns, "name", "figure"),
            "name",
            "figure",
        ),
        "books_by_year": (
            books.books_by_year(filtered_books, settings.years[0]),
            "publication_year",
            "books",
        ),
        "rating_histogram": (books.rating_histogram(filtered_books), "bin", "books"),
        "top_languages": (
            books.top_languages(filtered_books),
            "language_code",
            "books",
        ),
        "books_explorer": (
            books.explore_books(filtered_books, [settings.term], [settings.sort_by]),
            "book_id",
            "sort_value",
        ),
        "top_rated_books": (
            books.top_rated(filtered_books),
            "book_id",
            "average_rating",
        ),
        "star_distribution": (
            reviews.star_distribution(all_reviews),
            "stars",
            "reviews",
        ),
        "review_category_share": (
            reviews.category_share(all_reviews),
            "review_category",
            "share",
        ),
        "daily_review_activity": (
            reviews.daily_activity(all_reviews),
            "review_date",
            "reviews",
        ),
        "trending_books": (
            trending_books(all_reviews, all_books, settings.now),
            "book_id",
            "gain",
        ),
    }
    return union_with_label(
        {name: _to_panel_items(*panel) for name, panel in panels.items()}, "panel"
    )


def _to_panel_items(df: DataFrame, item_col: str, value_col: str) -> DataFrame:
    rank_expr = "rank" if "rank" in df.columns else "NULL"
    return df.selectExpr(
        f"string({item_col}) AS item",
        f"int({rank_expr}) AS rank",
        f"double({value_col}) AS value",
    )
