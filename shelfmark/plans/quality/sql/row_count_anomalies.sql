WITH days AS (
    SELECT unnest(generate_series(min(ingestion_date), max(ingestion_date), INTERVAL 1 DAY))::DATE AS ingestion_date
    FROM landed_rows
), counts AS (
    SELECT entity, ingestion_date, count(record_id) AS row_count
    FROM (SELECT *, unnest(['books', 'authors', 'reviews', 'genres']) AS entity FROM days)
    LEFT JOIN landed_rows USING (entity, ingestion_date) GROUP BY ALL
)
SELECT *, lag(row_count) OVER (PARTITION BY entity ORDER BY ingestion_date) AS previous_count,
       coalesce(previous_count > 0 AND row_count * 10 <= previous_count, false) AS is_anomaly
FROM counts
