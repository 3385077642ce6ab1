-- The elements of the four entities' list pages.
SELECT response_id, run_ts, fetched_at, entity,
       generate_subscripts(records, 1) - 1 AS record_idx, unnest(records) AS record
FROM (SELECT *, endpoint AS entity, json_extract(document -> endpoint, '$[*]') AS records
      FROM parsed_responses
      WHERE endpoint IN ('books', 'authors', 'reviews', 'genres'))
