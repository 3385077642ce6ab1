WITH fact_days AS (
    SELECT ingestion_date AS day FROM silver_books
    UNION SELECT unnest([ingestion_date, created_at::DATE]) FROM silver_reviews
), listed AS (
    SELECT 'dim_book' AS table_name, book_id, title AS label FROM gold_books
    UNION ALL BY NAME
    SELECT 'dim_author' AS table_name, author_id, name AS label FROM silver_authors WHERE author_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY author_id ORDER BY ingestion_timestamp DESC NULLS LAST, ingestion_date DESC) = 1
    UNION ALL BY NAME
    SELECT 'dim_genre' AS table_name, genre_id, name AS label FROM silver_genres WHERE genre_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY genre_id ORDER BY ingestion_date DESC) = 1
    UNION ALL BY NAME
    SELECT 'dim_time' AS table_name, strftime(date, '%Y%m%d')::INT AS date_id, dayname(date) AS label
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS date FROM fact_days)
    UNION ALL BY NAME
    SELECT 'fact_book_ratings' AS table_name, book_id, genre_id, strftime(ingestion_date, '%Y%m%d')::INT AS date_id,
           unnest(if(len(list_distinct(author_ids)) > 0, list_distinct(author_ids), [NULL])) AS author_id,
           average_rating AS rating, ratings_count AS votes
    FROM silver_books LEFT JOIN genre_links USING (book_id) WHERE book_id IS NOT NULL
    UNION ALL BY NAME
    SELECT 'fact_reviews' AS table_name, review_id, book_id, strftime(created_at, '%Y%m%d')::INT AS date_id, rating,
           likes_count AS votes
    FROM gold_reviews
)
SELECT table_name, review_id, book_id, author_id, genre_id, date_id, label, rating, votes FROM listed
