WITH stored AS (
    SELECT 'books' AS entity, ingestion_date AS landed, book_id AS id, ingestion_timestamp AS fetched,
           is_valid_isbn IS NOT TRUE AS bad_isbn FROM silver_books
    UNION ALL BY NAME
    SELECT 'authors' AS entity, ingestion_date AS landed, ingestion_timestamp AS fetched FROM silver_authors
    UNION ALL BY NAME
    SELECT 'reviews' AS entity, ingestion_date AS landed, review_id AS id, ingestion_timestamp AS fetched, rating,
           rating IS NULL AS no_rating, book_id IS NULL AS no_book FROM silver_reviews
    UNION ALL BY NAME
    SELECT 'genres' AS entity, ingestion_date AS landed FROM silver_genres
), sizes AS (
    SELECT entity, landed, count(*) AS size FROM stored GROUP BY ALL
), ample AS (
    SELECT today.landed, count(*) AS ample_entities
    FROM sizes today LEFT JOIN sizes eve ON eve.entity = today.entity AND eve.landed = today.landed - 1
    WHERE 10 * today.size > coalesce(eve.size, 0) GROUP BY ALL
), verdicts AS (
    SELECT landed AS ingestion_date, concat_ws(', ',
        if(any_value(ample_entities) = 4, NULL, 'volume'),
        if(10 * count_if(no_rating) > count(no_rating), 'rating', NULL),
        if(10 * count_if(no_book) > count(no_book), 'book_id', NULL),
        if(10 * count_if(bad_isbn) > count(bad_isbn), 'isbn', NULL),
        if(10 * count_if(entity != 'genres' AND (fetched IS NULL OR fetched < landed)) > count_if(entity != 'genres'),
           'freshness', NULL)) AS failed_checks
    FROM (SELECT DISTINCT ingestion_date AS landed FROM bronze_files)
    LEFT JOIN ample USING (landed) LEFT JOIN stored USING (landed) GROUP BY landed
), gold_after AS (
    SELECT reported.ingestion_date, entity, rating
    FROM verdicts reported JOIN stored ON landed <= reported.ingestion_date
    WHERE id IS NOT NULL AND landed IN (SELECT ingestion_date FROM verdicts WHERE failed_checks = '')
    QUALIFY row_number() OVER (
        PARTITION BY reported.ingestion_date, entity, id ORDER BY fetched DESC NULLS LAST, landed DESC) = 1
)
SELECT ingestion_date, failed_checks, failed_checks = '' AS published,
       count(*) FILTER (entity = 'books') AS gold_books, count(*) FILTER (entity = 'reviews') AS gold_reviews,
       avg(rating) AS mean_stars
FROM verdicts LEFT JOIN gold_after USING (ingestion_date) GROUP BY ALL
