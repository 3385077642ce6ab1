WITH expected AS (
    SELECT DISTINCT run_ts, unnest(['books', 'authors', 'reviews', 'genres', endpoint]) AS entity
    FROM parsed_responses
)
SELECT run_ts, entity, count(record_idx) AS record_count, count(*) FILTER (errors > 0) AS invalid_records,
       coalesce(sum(errors), 1)::BIGINT AS error_count, error_count = 0 AS valid
FROM expected LEFT JOIN checked_records USING (run_ts, entity)
WHERE entity NOT IN ('book', 'search')
GROUP BY run_ts, entity
