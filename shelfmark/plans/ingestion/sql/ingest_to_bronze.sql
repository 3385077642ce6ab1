SELECT run_ts,
       max(record_count) FILTER (entity = 'books') AS books,
       max(record_count) FILTER (entity = 'authors') AS authors,
       max(record_count) FILTER (entity = 'reviews') AS reviews,
       max(record_count) FILTER (entity = 'genres') AS genres,
       sum(error_count)::BIGINT AS error_count,
       coalesce(string_agg(entity, ', ' ORDER BY place) FILTER (NOT valid), '') AS failed_entities,
       bool_and(valid) AS schema_validation,
       min(record_count) > 0 AS record_count_check,
       min(record_count) > 0 AS no_empty_datasets,
       if(bool_and(valid), sum(record_count), 0)::BIGINT AS landed_records
FROM (SELECT *, list_position(['books', 'authors', 'reviews', 'genres'], entity) AS place FROM validation_summary)
WHERE place IS NOT NULL
GROUP BY run_ts
