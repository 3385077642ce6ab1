SELECT 'books' AS entity, ingestion_date, book_id AS id, ingestion_timestamp, title AS label FROM silver_books
UNION ALL SELECT 'authors', ingestion_date, author_id, ingestion_timestamp, name FROM silver_authors
UNION ALL SELECT 'reviews', ingestion_date, review_id, ingestion_timestamp, review_category FROM silver_reviews
UNION ALL SELECT 'genres', ingestion_date, genre_id, NULL, name FROM silver_genres
