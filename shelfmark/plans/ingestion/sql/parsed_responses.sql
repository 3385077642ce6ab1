-- Saved responses with UTC times; document is the body if it is a successful JSON object.
SELECT response_id, endpoint, search_query, http_status,
       timezone('UTC', run_ts) AS run_ts,
       timezone('UTC', fetched_at) AS fetched_at,
       CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS document
FROM api_responses
