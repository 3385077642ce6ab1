"""Per-book review counts and mean ratings, updated incrementally as reviews are added, edited or reassigned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfmark.functions.numbers import whole_stars
from shelfmark.operators.upsert import plan_upserts
from shelfmark.plans.silver.catalog import RECORD_RECENCY
from shelfmark.schemas import BIGINT, INT, STRING, TIMESTAMP, struct_of
from shelfmark.sources.versioned import VersionedTable, sum_of_versions
from shelfmark.streaming.runner import POLLING_INTERVAL, start_micro_batches

_RATING_SCHEMA = struct_of(book_id=STRING, stars=INT)
_RATING_STATE_SCHEMA = struct_of(
    id=STRING,
    ingestion_timestamp=TIMESTAMP,
    record_id=BIGINT,
    vote=_RATING_SCHEMA,
    withdrawn=_RATING_SCHEMA,
)
_TOTALS_SCHEMA = struct_of(book_id=STRING, reviews=BIGINT, star_sum=BIGINT)


def start_book_ratings(
    records: DataFrame, state_root: str, interval: str | None = POLLING_INTERVAL
) -> StreamingQuery:
    """Aggregate a stream of raw reviews into the table read by :func:`read_book_ratings`.

    One table holds each review's current rating and another the totals per book. A newer version of a
    review adds its rating and retracts the previous one, so a batch writes only deltas and popular
    books are never fully re-aggregated. Ratings are sorted by review id, so a small batch reads only
    the Parquet pages that may contain its ids. Both tables use the batch id as the commit version, which
    lets a replay skip completed writes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ratings, totals = _state_tables(batch_df.sparkSession, state_root)
        if not ratings.is_committed(batch_id):
            ratings.put(_get_changed_ratings(batch_df, ratings), batch_id)
        if not totals.is_committed(batch_id):
            totals.put(_compute_rating_deltas(ratings.changes([batch_id])), batch_id)

    return start_micro_batches(records, process_batch, state_root, interval)


def read_book_ratings(spark: SparkSession, state_root: str) -> DataFrame:
    """Return the count, sum and mean of ratings for every book that currently has rated reviews."""
    _, totals = _state_tables(spark, state_root)
    return (
        totals.read()
        .filter("reviews > 0")
        .withColumn("mean_stars", F.expr("star_sum / reviews"))
    )


def _state_tables(
    spark: SparkSession, root: str
) -> tuple[VersionedTable, VersionedTable]:
    ratings = VersionedTable(spark, f"{root}/votes", _RATING_STATE_SCHEMA, "id")
    return ratings, VersionedTable(
        spark, f"{root}/book_ratings", _TOTALS_SCHEMA, "book_id", sum_of_versions
    )


def _get_changed_ratings(batch_df: DataFrame, ratings: VersionedTable) -> DataFrame:
    rating = F.struct("book_id", whole_stars(F.col("rating")).alias("stars")).alias(
        "vote"
    )
    incoming_df = batch_df.filter("id IS NOT NULL").select(
        "id", *RECORD_RECENCY, rating, F.lit(0).alias("version")
    )
    upserts_df = plan_upserts(
        ratings.read(keys=incoming_df), incoming_df, "id", RECORD_RECENCY, ["vote"]
    )
    return upserts_df.filter("action != 'ignored'").withColumn(
        "withdrawn", F.col("previous.vote")
    )


def _compute_rating_deltas(changes_df: DataFrame) -> DataFrame:
    deltas_df = (
        changes_df.selectExpr("stack(2, 1, vote, -1, withdrawn) AS (sign, vote)")
        .filter("vote.book_id IS NOT NULL AND vote.stars IS NOT NULL")
        .selectExpr("vote.book_id", "sign AS reviews", "sign * vote.stars AS star_sum")
    )
    return sum_of_versions(deltas_df, "book_id")
