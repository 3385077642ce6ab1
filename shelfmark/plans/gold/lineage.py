"""Record-level lineage: the last layer each Bronze record reached and the source record of each Gold row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.operators.dedup import latest_per_key
from shelfmark.operators.joins import salted_join
from shelfmark.operators.ranking import top_per_group
from shelfmark.plans.ingestion.envelopes import explode_envelopes
from shelfmark.plans.silver.catalog import SILVER_RECENCY
from shelfmark.plans.silver.job import ENVELOPE_RECENCY
from shelfmark.schemas import ENTITIES
from shelfmark.sources.scratch import materialize


def trace_records(files: DataFrame) -> DataFrame:
    """Return each record's location, id, last layer ``reached`` and the source location of its id's Gold row.

    Only the fields needed for deduplication are parsed. Records without an id never reach Gold.
    """
    is_genre = F.col("entity") == "genres"
    location_cols = ["file_id", "record_idx"]
    fields = explode_envelopes(files.filter(F.col("entity").isin(*ENTITIES)))
    fields = fields.withColumn(
        "record", J.members("record", ["id", "name", "ingestion_timestamp"])
    ).select(
        *location_cols,
        "ingestion_date",
        F.struct("entity", J.as_scalar_text(F.col("record.id")).alias("id")).alias(
            "subject"
        ),
        F.when(is_genre, F.trim(J.as_scalar_text(F.col("record.name")))).alias(
            "genre_name"
        ),
        F.when(~is_genre, J.as_instant(F.col("record.ingestion_timestamp"))).alias(
            "ingestion_timestamp"
        ),
    )
    records = materialize(fields)
    dedup_order = [
        F.asc_nulls_last("genre_name"),
        *map(F.desc_nulls_last, ENVELOPE_RECENCY),
    ]
    silver = materialize(
        top_per_group(records, ["subject", "ingestion_date"], dedup_order, 1)
    )
    gold = latest_per_key(
        silver.filter("subject.id IS NOT NULL"), ["subject"], SILVER_RECENCY
    )
    gold = gold.selectExpr(
        "subject", "file_id AS gold_file_id", "record_idx AS gold_position"
    )
    flagged = records.join(
        silver.select(*location_cols, F.lit(True).alias("in_silver")),
        location_cols,
        "left",
    )
    return salted_join(
        flagged, gold, "subject", "file_id", "left", count_in=records
    ).selectExpr(
        "file_id",
        "record_idx AS position",
        "subject.entity",
        "ingestion_date",
        "subject.id",
        "CASE WHEN file_id = gold_file_id AND record_idx = gold_position THEN 'gold'"
        " WHEN in_silver THEN 'silver' ELSE 'bronze' END AS reached",
        "gold_file_id",
        "gold_position",
    )
