WITH seen AS (
    SELECT ingestion_date AS day FROM book_records
    UNION SELECT unnest([ingestion_date, created::DATE]) FROM timed_reviews
)
SELECT strftime(date, '%Y%m%d')::INT AS date_id, date, year(date) AS year, quarter(date) AS quarter,
       month(date) AS month, dayname(date) AS day_of_week
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS date FROM seen)
