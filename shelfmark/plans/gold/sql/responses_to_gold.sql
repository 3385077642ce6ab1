SELECT entity, coalesce(fetched, 0) AS fetched, coalesce(invalid, 0) AS invalid,
       coalesce(bronze, 0) AS bronze_records, coalesce(silver, 0) AS silver_rows, coalesce(gold, 0) AS gold_rows,
       last_update
FROM (SELECT unnest(['books', 'authors', 'reviews', 'genres']) AS entity)
LEFT JOIN (SELECT entity, count(*) AS fetched, count(*) FILTER (errors > 0) AS invalid
           FROM checked_records GROUP BY entity) USING (entity)
LEFT JOIN (SELECT entity, count(*) AS bronze, count(DISTINCT (run_ts::DATE, record ->> 'id')) AS silver,
                  count(DISTINCT record ->> 'id') AS gold, max(fetched_at) AS last_update
           FROM accepted_records GROUP BY entity) USING (entity)
