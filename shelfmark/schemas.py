"""Declared schemas of the input tables and of the Silver and Gold layers."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VECTOR = ArrayType(FloatType())

ENTITIES = ("books", "authors", "reviews", "genres")
ENTITY_KEYS = {
    "books": "book_id",
    "authors": "author_id",
    "reviews": "review_id",
    "genres": "genre_id",
}
RECORD_TABLES = {
    "books": "book_records",
    "authors": "author_records",
    "reviews": "review_records",
    "genres": "genre_records",
}
EMBEDDING_SIZE = 32


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def with_fields(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of the schema with the given columns appended."""
    return StructType([*schema, *struct_of(**columns)])


# The fields that the book API returns for each entity.
ENTITY_FIELDS = {
    "books": {
        "id": STRING,
        "title": STRING,
        "isbn": STRING,
        "isbn13": STRING,
        "authors": ArrayType(struct_of(id=STRING, name=STRING)),
        "average_rating": DOUBLE,
        "ratings_count": BIGINT,
        "text_reviews_count": BIGINT,
        "publication_year": INT,
        "publication_month": INT,
        "publication_day": INT,
        "publisher": STRING,
        "description": STRING,
        "image_url": STRING,
        "num_pages": INT,
        "language_code": STRING,
    },
    "authors": {
        "id": STRING,
        "name": STRING,
        "about": STRING,
        "born_at": STRING,
        "hometown": STRING,
        "image_url": STRING,
        "works_count": INT,
        "average_rating": DOUBLE,
        "ratings_count": BIGINT,
    },
    "reviews": {
        "id": STRING,
        "book_id": STRING,
        "user_id": STRING,
        "rating": DOUBLE,
        "body": STRING,
        "created_at": STRING,
        "updated_at": STRING,
        "likes_count": INT,
    },
    "genres": {
        "id": STRING,
        "name": STRING,
        "description": STRING,
        "parent_id": STRING,
    },
}

TABLES = {
    "api_responses": struct_of(
        response_id=BIGINT,
        run_ts=TIMESTAMP,
        endpoint=STRING,
        search_query=STRING,
        http_status=INT,
        fetched_at=TIMESTAMP,
        body=STRING,
    ),
    "bronze_files": struct_of(
        file_id=BIGINT,
        ingestion_date=DATE,
        entity=STRING,
        file_name=STRING,
        content=STRING,
    ),
    **{
        table: struct_of(
            record_id=BIGINT,
            **ENTITY_FIELDS[entity],
            ingestion_timestamp=TIMESTAMP,
            ingestion_date=DATE
        )
        for entity, table in RECORD_TABLES.items()
    },
    "book_genres": struct_of(book_id=STRING, genre_id=STRING),
    "book_vectors": struct_of(book_id=STRING, embedding=VECTOR),
    "book_lookups": struct_of(lookup_id=BIGINT, book_id=STRING),
    "saved_searches": struct_of(
        search_id=BIGINT,
        kind=STRING,
        term=STRING,
        page=INT,
        per_page=INT,
        embedding=VECTOR,
    ),
}

SILVER = {
    "books": struct_of(
        book_id=STRING,
        title=STRING,
        isbn=STRING,
        isbn13=STRING,
        author_names=ArrayType(STRING),
        author_ids=ArrayType(STRING),
        average_rating=DOUBLE,
        ratings_count=BIGINT,
        text_reviews_count=BIGINT,
        publication_year=INT,
        publication_month=INT,
        publication_day=INT,
        publisher=STRING,
        description=STRING,
        image_url=STRING,
        num_pages=INT,
        language_code=STRING,
        ingestion_timestamp=TIMESTAMP,
        ingestion_date=DATE,
        processing_timestamp=TIMESTAMP,
        is_valid_isbn=BOOLEAN,
    ),
    "authors": struct_of(
        author_id=STRING,
        name=STRING,
        about=STRING,
        born_at=DATE,
        hometown=STRING,
        image_url=STRING,
        works_count=INT,
        average_rating=DOUBLE,
        ratings_count=BIGINT,
        ingestion_timestamp=TIMESTAMP,
        ingestion_date=DATE,
        processing_timestamp=TIMESTAMP,
    ),
    "reviews": struct_of(
        review_id=STRING,
        book_id=STRING,
        user_id=STRING,
        rating=INT,
        review_text=STRING,
        review_length=INT,
        created_at=TIMESTAMP,
        updated_at=TIMESTAMP,
        likes_count=INT,
        ingestion_timestamp=TIMESTAMP,
        ingestion_date=DATE,
        processing_timestamp=TIMESTAMP,
        has_text=BOOLEAN,
        review_category=STRING,
    ),
    "genres": struct_of(
        genre_id=STRING,
        name=STRING,
        ingestion_date=DATE,
        processing_timestamp=TIMESTAMP,
    ),
}

STAR = {
    "dim_book": struct_of(
        book_id=STRING,
        title=STRING,
        isbn=STRING,
        publication_year=INT,
        num_pages=INT,
        language_code=STRING,
        description=STRING,
    ),
    "dim_author": struct_of(
        author_id=STRING,
        name=STRING,
        born_at=DATE,
        works_count=INT,
        average_rating=DOUBLE,
    ),
    "dim_genre": struct_of(
        genre_id=STRING,
        name=STRING,
        parent_genre_id=STRING,
        root_genre_id=STRING,
        depth=INT,
    ),
    "dim_time": struct_of(
        date_id=INT, date=DATE, year=INT, quarter=INT, month=INT, day_of_week=STRING
    ),
    "fact_book_ratings": struct_of(
        rating_id=BIGINT,
        book_id=STRING,
        author_id=STRING,
        genre_id=STRING,
        date_id=INT,
        rating_value=DOUBLE,
        rating_count=BIGINT,
        review_count=BIGINT,
    ),
    "fact_reviews": struct_of(
        review_id=STRING,
        book_id=STRING,
        user_id=STRING,
        date_id=INT,
        rating=INT,
        likes_count=INT,
        review_length=INT,
        has_text=BOOLEAN,
    ),
}
