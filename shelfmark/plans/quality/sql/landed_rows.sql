-- The bookkeeping columns of all four records tables, without redeliveries.
SELECT 'books' AS entity, record_id, id, ingestion_timestamp, ingestion_date FROM book_records
UNION SELECT 'authors', record_id, id, ingestion_timestamp, ingestion_date FROM author_records
UNION SELECT 'reviews', record_id, id, ingestion_timestamp, ingestion_date FROM review_records
UNION SELECT 'genres', record_id, id, ingestion_timestamp, ingestion_date FROM genre_records
