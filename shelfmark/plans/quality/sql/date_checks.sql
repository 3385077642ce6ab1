WITH published AS (
    SELECT id, publication_year,
           try(make_date(publication_year, coalesce(publication_month, 1), coalesce(publication_day, 1))) AS day
    FROM latest_books WHERE publication_year IS NOT NULL
)
SELECT * FROM (
    SELECT 'books' AS entity, id,
           CASE WHEN publication_year NOT BETWEEN 1000 AND 2100 OR day IS NULL THEN 'impossible_date'
                WHEN day > DATE '2024-02-01' THEN 'future_date' END AS problem
    FROM published
    UNION ALL
    SELECT 'reviews', id, unnest([
        if((created_at IS NOT NULL AND created IS NULL) OR (updated_at IS NOT NULL AND updated IS NULL),
           'unreadable_time', NULL),
        if(created > TIMESTAMP '2024-02-01', 'future_date', NULL),
        if(updated < created, 'updated_before_created', NULL)])
    FROM current_reviews)
WHERE problem IS NOT NULL
