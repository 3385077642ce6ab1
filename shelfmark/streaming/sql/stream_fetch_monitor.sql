SELECT time_bucket(INTERVAL 10 MINUTE, fetched) AS slot_start, count(*) AS records,
       count(*) FILTER (ingestion_date > fetched::DATE) AS late_records,
       count(*) FILTER (rating IS NULL OR rating NOT BETWEEN 1 AND 5) AS bad_ratings
FROM (SELECT DISTINCT record_id, timezone('UTC', ingestion_timestamp) AS fetched, ingestion_date, rating
      FROM review_records WHERE ingestion_timestamp IS NOT NULL)
GROUP BY slot_start
