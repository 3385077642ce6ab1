"""Extract records from saved HTTP responses.

A ``record`` column uses the :mod:`shelfmark.functions.json_values` representation, which preserves
unknown fields and the original JSON types.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions import json_values as J
from shelfmark.functions.times import iso_text
from shelfmark.schemas import ENTITIES

SOURCE = "catalog_api"
INGESTION_METADATA_FIELDS = ["ingestion_timestamp", "source"]
SINGLE_BOOK_ENDPOINT = "book"
SEARCH_ENDPOINT = "search"


def extract_page_records(responses: DataFrame) -> DataFrame:
    """Explode entity list pages into one row per record, using the endpoint as ``entity``.

    Any other response, such as an error, a truncated body or an unknown endpoint, is kept as one row
    with a null ``record_idx``, so reports can count responses and records in a single pass.
    """
    endpoint = F.col("endpoint")
    pages = responses.withColumn(
        "page",
        F.when(endpoint.isin(*ENTITIES), J.members(_parse_body(), arrays=ENTITIES)),
    )
    records = F.coalesce(
        *(F.when(endpoint == entity, F.col(f"page.{entity}")) for entity in ENTITIES)
    )
    return pages.select(
        "response_id",
        "run_ts",
        "fetched_at",
        "http_status",
        endpoint.alias("entity"),
        F.posexplode_outer(records).alias("record_idx", "record"),
    ).withColumn("record_bytes", F.octet_length("record"))


def add_ingestion_metadata(
    record: Column, fetched_at: Column | str, source: str = SOURCE
) -> Column:
    """Return the record as JSON text with ``ingestion_timestamp`` and ``source`` added or overwritten."""
    return J.with_members(
        record, {"ingestion_timestamp": iso_text(fetched_at), "source": F.lit(source)}
    )


def unwrap_responses(responses: DataFrame, source: str = SOURCE) -> DataFrame:
    """Return one record per list-page element and per single-book response, with ingestion metadata."""
    columns = ["response_id", "record_idx", "entity", "fetched_at", "record"]
    page_records = extract_page_records(
        responses.filter(F.col("endpoint").isin(*ENTITIES))
    ).filter("record_idx IS NOT NULL")
    is_successful_book_response = (F.col("endpoint") == SINGLE_BOOK_ENDPOINT) & (
        F.col("http_status") == 200
    )
    single_book_records = responses.filter(
        is_successful_book_response & J.is_single_json_object("body")
    ).withColumns(
        {
            "record_idx": F.lit(0),
            "entity": F.lit("books"),
            "record": J.member(_parse_body(), "book"),
        }
    )
    record = F.col("record")
    field_names = F.array_union(
        F.coalesce(J.member_names(record), F.array()), F.lit(INGESTION_METADATA_FIELDS)
    )
    return (
        page_records.select(*columns)
        .unionByName(single_book_records.select(*columns))
        .select(
            "response_id",
            "record_idx",
            "entity",
            J.member(record, "id").alias("id"),
            F.size(field_names).alias("field_count"),
            F.col("fetched_at").alias("ingestion_timestamp"),
            F.lit(source).alias("source"),
            add_ingestion_metadata(record, "fetched_at", source).alias("record"),
        )
        .withColumn("id", J.as_text(F.col("id")))
    )


def unwrap_search_results(responses: DataFrame, source: str = SOURCE) -> DataFrame:
    """Return one book record per search hit, with ingestion metadata and the query. Hits without a book are kept."""
    results = J.array_member(J.member(_parse_body(), "search"), "results")
    book = F.col("book")
    metadata = {
        "ingestion_timestamp": iso_text("fetched_at"),
        "source": F.lit(source),
        "search_query": F.col("search_query"),
    }
    return (
        responses.filter(F.col("endpoint") == SEARCH_ENDPOINT)
        .select(
            "response_id",
            "search_query",
            "fetched_at",
            F.posexplode(results).alias("hit_idx", "hit"),
        )
        .withColumn("book", J.member("hit", "best_book"))
        .withColumn("fields", J.members(book, ["id", "title"]))
        .select(
            "response_id",
            "hit_idx",
            "search_query",
            J.is_object(book).eqNullSafe(True).alias("has_book"),
            J.as_text(F.col("fields.id")).alias("book_id"),
            J.as_text(F.col("fields.title")).alias("title"),
            F.col("fetched_at").alias("ingestion_timestamp"),
            F.lit(source).alias("source"),
            J.with_members(book, metadata).alias("record"),
        )
    )


def _parse_body() -> Column:
    return F.when(F.col("http_status") == 200, J.parse_object("body"))
