WITH known AS (
    SELECT * FROM book_records WHERE id IS NOT NULL
), tables AS (
    SELECT day, id, ingestion_date, ratings_count,
           min(ingestion_date) OVER book AS first_day, max(ingestion_date) OVER book AS last_day
    FROM (SELECT DISTINCT ingestion_date AS day FROM known) JOIN known ON ingestion_date <= day
    WINDOW book AS (PARTITION BY day, id)
    QUALIFY row_number() OVER (PARTITION BY day, id ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
)
SELECT day AS ingestion_date,
       count(*) FILTER (first_day = day) AS inserted,
       count(*) FILTER (first_day < day AND tables.ingestion_date = day) AS updated,
       count(*) FILTER (last_day = day AND tables.ingestion_date < day) AS ignored,
       count(*) AS table_rows,
       sum(greatest(ratings_count, 0))::BIGINT AS total_ratings
FROM tables GROUP BY day
