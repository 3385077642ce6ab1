SELECT run_ts, entity, run_ts::DATE AS ingestion_date, count(*) AS record_count, max(fetched_at) AS last_fetched_at
FROM accepted_records GROUP BY ALL
