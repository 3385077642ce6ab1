"""Machine learning queries on a data directory. Review models train only on reviews created before ``cutoff``."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.operators.topics import embed_texts
from shelfmark.plans.learning import recommendations
from shelfmark.plans.learning.descriptions import DescriptionIndex
from shelfmark.plans.learning.ratings import fit_rating_model
from shelfmark.plans.reporting_date import A_WEEK_EARLIER
from shelfmark.plans.silver.catalog import current
from shelfmark.schemas import EMBEDDING_SIZE
from shelfmark.sources.scratch import materialize, new_folder
from shelfmark.sources.tables import read_table


def predict_ratings(
    spark: SparkSession, data_dir: str, cutoff: datetime = A_WEEK_EARLIER
) -> DataFrame:
    """Predict the rating of each rated review at or after ``cutoff`` using a model trained on earlier reviews."""
    reviews = current(spark, data_dir, "reviews")
    ratings = materialize(
        reviews.selectExpr(
            "review_id", "user_id", "book_id", "rating AS stars", "created_at"
        ).dropna()
    )
    is_train = F.col("created_at") < cutoff
    return fit_rating_model(ratings.filter(is_train)).predict(
        ratings.filter(~is_train).drop("created_at")
    )


def recommend_books(
    spark: SparkSession, data_dir: str, cutoff: datetime = A_WEEK_EARLIER
) -> DataFrame:
    """Recommend ten unread books to each reader who liked a book before ``cutoff``."""
    return recommendations.recommend_books(
        current(spark, data_dir, "reviews").filter(F.col("created_at") < cutoff)
    )


def embed_book_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each book that has a description, using a model trained only on the descriptions."""
    return embed_texts(
        current(spark, data_dir, "books"), "book_id", "description", EMBEDDING_SIZE
    )


def search_by_description(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten books whose descriptions are most similar to each saved semantic search."""
    index = DescriptionIndex(spark, new_folder(spark, "descriptions"))
    index.learn(current(spark, data_dir, "books"))
    return index.search(
        read_table(spark, data_dir, "saved_searches").filter("kind = 'semantic'")
    )
