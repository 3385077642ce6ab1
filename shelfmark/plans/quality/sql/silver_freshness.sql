SELECT entity, count(DISTINCT [id]) FILTER (record_id IS NOT NULL) AS records,
       timezone('UTC', max(ingestion_timestamp)) AS last_update,
       floor((epoch_us(TIMESTAMP '2024-02-01') - epoch_us(last_update)) / 1e6)::BIGINT AS age_seconds,
       coalesce(last_update >= TIMESTAMP '2024-01-31', false) AS is_fresh
FROM (SELECT unnest(['books', 'authors', 'reviews']) AS entity, DATE '2024-01-31' AS ingestion_date)
LEFT JOIN landed_rows USING (entity, ingestion_date)
GROUP BY entity
