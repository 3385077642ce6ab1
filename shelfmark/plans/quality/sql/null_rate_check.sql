WITH cells AS (
    SELECT 'books' AS entity, * FROM (
        UNPIVOT (SELECT DISTINCT record_id, ingestion_date, COLUMNS(* EXCLUDE (record_id, ingestion_date)) IS NULL
                 FROM book_records)
        ON COLUMNS(* EXCLUDE (record_id, ingestion_date)) INTO NAME column_name VALUE absent)
    UNION ALL
    SELECT 'authors', * FROM (
        UNPIVOT (SELECT DISTINCT record_id, ingestion_date, COLUMNS(* EXCLUDE (record_id, ingestion_date)) IS NULL
                 FROM author_records)
        ON COLUMNS(* EXCLUDE (record_id, ingestion_date)) INTO NAME column_name VALUE absent)
    UNION ALL
    SELECT 'reviews', * FROM (
        UNPIVOT (SELECT DISTINCT record_id, ingestion_date, COLUMNS(* EXCLUDE (record_id, ingestion_date)) IS NULL
                 FROM review_records)
        ON COLUMNS(* EXCLUDE (record_id, ingestion_date)) INTO NAME column_name VALUE absent)
)
SELECT entity, ingestion_date, column_name, count(*) AS row_count, count(*) FILTER (absent) AS null_count,
       null_count / row_count AS null_rate,
       if(column_name = 'id' OR entity || '.' || column_name IN (
           'books.title', 'books.isbn', 'books.authors', 'authors.name', 'reviews.book_id', 'reviews.rating'),
          0, 0.1)::DOUBLE AS max_rate,
       null_rate <= max_rate AS passed
FROM cells GROUP BY entity, ingestion_date, column_name
