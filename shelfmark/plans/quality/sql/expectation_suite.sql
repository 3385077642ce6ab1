WITH judged AS (
    SELECT DISTINCT record_id, ingestion_date, unnest(['between', 'not_null']) AS expectation,
           unnest(['rating', 'book_id']) AS column_name, unnest([rating BETWEEN 1 AND 5, book_id IS NOT NULL]) AS holds
    FROM review_records
), counts AS (
    SELECT ingestion_date, expectation, column_name,
           count(holds) AS evaluated, count(*) FILTER (NOT holds) AS unexpected
    FROM judged GROUP BY ALL
)
SELECT *, unexpected / nullif(evaluated, 0) AS unexpected_rate, unexpected = 0 AS success,
       bool_and(unexpected = 0) OVER (PARTITION BY ingestion_date) AS day_success
FROM counts
