"""Dashboard queries on a data directory, using the default filters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfmark.operators.calendar import get_ingestion_dates
from shelfmark.plans.dashboard import books, reviews
from shelfmark.plans.dashboard.panels import DashboardSettings, dashboard_panels
from shelfmark.plans.reporting_date import A_WEEK_EARLIER
from shelfmark.plans.silver.catalog import Catalog, current
from shelfmark.plans.silver.job import write_silver_tables
from shelfmark.sources.scratch import new_folder
from shelfmark.sources.tables import read_bronze_archive

EXPLORER_TERMS = ("", "^the.*night|river|élvan")
BACKLIST_VIEW = DashboardSettings(
    A_WEEK_EARLIER,
    years=(1900, 2015),
    min_rating=3.5,
    term="^the|river",
    sort_by="Most Popular",
)


def dashboard_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``silver_books`` view and return its 1,000 most-rated books, flagging those passing the filters."""
    Catalog.from_records(spark, data_dir).register_views(["books"])
    return books.most_rated_books(spark.table("silver_books")).withColumn(
        "shown", books.passes_filters()
    )


def dashboard_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the ``silver_reviews`` view and return all its rated reviews."""
    Catalog.from_records(spark, data_dir).register_views(["reviews"])
    return reviews.rated_reviews(spark.table("silver_reviews"))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, mean rating and total ratings of filtered books, and the count of all rated reviews."""
    return books.overview_kpis(
        _read_filtered_books(spark, data_dir), current(spark, data_dir, "reviews")
    )


def overview_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver tables from the Bronze files and compute the overview KPIs from those tables."""
    catalog = _build_lake_catalog(spark, data_dir)
    return books.overview_kpis(
        books.filter_books(catalog.current("books")), catalog.current("reviews")
    )


def serve_dashboard(
    spark: SparkSession, data_dir: str, settings: DashboardSettings = BACKLIST_VIEW
) -> DataFrame:
    """Build every dashboard panel from the stored Silver tables for one user's settings."""
    return dashboard_panels(_build_lake_catalog(spark, data_dir), settings)


def books_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count filtered books per publication year."""
    return books.books_by_year(_read_filtered_books(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 50-bin histogram of average ratings for the filtered books."""
    return books.rating_histogram(_read_filtered_books(spark, data_dir))


def top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 languages by number of filtered books."""
    return books.top_languages(_read_filtered_books(spark, data_dir))


def books_explorer(
    spark: SparkSession, data_dir: str, terms: Sequence[str] = EXPLORER_TERMS
) -> DataFrame:
    """Return the top 20 filtered books per title pattern for each of the four sort orders."""
    return books.explore_books(_read_filtered_books(spark, data_dir), terms)


def book_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display card for each filtered book."""
    return books.book_cards(_read_filtered_books(spark, data_dir))


def popularity_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a deterministic sample of 500 popular books for plotting rating against popularity."""
    return books.popularity_sample(_read_filtered_books(spark, data_dir), seed=seed)


def top_rated_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 highest-rated filtered books with at least 1,000 ratings."""
    return books.top_rated(_read_filtered_books(spark, data_dir))


def star_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per star rating."""
    return reviews.star_distribution(current(spark, data_dir, "reviews"))


def review_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of rated reviews per length category, largest first."""
    return reviews.category_share(current(spark, data_dir, "reviews"))


def review_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated reviews per length category, sorted by name, for the text vs. rating-only bar chart."""
    return reviews.category_counts(current(spark, data_dir, "reviews"))


def daily_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rated reviews per day for the latest 30 dates with activity."""
    return reviews.daily_activity(current(spark, data_dir, "reviews"))


def _read_filtered_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return books.filter_books(current(spark, data_dir, "books"))


def _build_lake_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    bronze_files = read_bronze_archive(spark, data_dir)
    silver_dir = new_folder(spark, "silver")
    write_silver_tables(
        bronze_files,
        silver_dir,
        ["books", "reviews"],
        get_ingestion_dates(bronze_files),
    )
    return Catalog.from_silver(spark, silver_dir)
