-- Fetched records with the number and the sorted list of their violations.
SELECT r.*, coalesce(errors, 0) AS errors, coalesce(reasons, '') AS reasons
FROM fetched_records r
LEFT JOIN (SELECT response_id, record_idx, count(*) AS errors,
                  string_agg(field || ':' || kind, ',' ORDER BY field || ':' || kind) AS reasons
           FROM record_violations GROUP BY ALL) USING (response_id, record_idx)
