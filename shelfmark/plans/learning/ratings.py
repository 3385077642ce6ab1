"""Baseline rating prediction from a global mean, user biases and book biases."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.numbers import RATING_RANGE
from shelfmark.operators.joins import salted_join
from shelfmark.sources.scratch import materialize

# L2 regularization strength, equivalent to adding this many zero-residual reviews to each bias estimate.
REG_PARAM = 2.0
NUM_ITERATIONS = 2


@dataclass(frozen=True)
class RatingModel:
    """Predicts a rating as the global mean plus a user bias and a book bias.

    The biases are DataFrames, so the model scales with users and books without being collected to the driver.
    """

    mean: float
    book_offsets: DataFrame
    reader_offsets: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_stars`` to rows with ``user_id`` and ``book_id``. Unseen users and books get zero bias."""
        with_book_bias = salted_join(
            pairs,
            self.book_offsets.toDF("book_id", "_book"),
            "book_id",
            "user_id",
            "left",
        )
        with_biases = salted_join(
            with_book_bias,
            self.reader_offsets.toDF("user_id", "_reader"),
            "user_id",
            "book_id",
            "left",
            count_in=pairs,
        )
        lower, upper = (F.lit(float(bound)) for bound in RATING_RANGE)
        rating = F.zeroifnull("_book") + F.zeroifnull("_reader") + self.mean
        return with_biases.select(
            *pairs.columns,
            F.least(F.greatest(rating, lower), upper).alias("predicted_stars")
        )


def fit_rating_model(
    ratings: DataFrame, reg_param: float = REG_PARAM, iterations: int = NUM_ITERATIONS
) -> RatingModel:
    """Fit user and book biases to materialized ``user_id, book_id, stars`` rows by alternating ridge regression."""
    mean = ratings.agg(F.avg("stars")).first()[0] or sum(RATING_RANGE) / 2

    def fit_biases(
        key: str, other_key: str, other_biases: DataFrame | None
    ) -> DataFrame:
        df, residual = ratings, F.col("stars") - mean
        if other_biases is not None:
            df = salted_join(ratings, other_biases, other_key, key)
            residual = residual - F.col("offset")
        return materialize(
            df.groupBy(key).agg(
                (F.sum(residual) / (F.count("*") + reg_param)).alias("offset")
            )
        )

    user_biases = None
    for _ in range(max(iterations, 1)):
        book_biases = fit_biases("book_id", "user_id", user_biases)
        user_biases = fit_biases("user_id", "book_id", book_biases)
    return RatingModel(mean, book_biases, user_biases)
