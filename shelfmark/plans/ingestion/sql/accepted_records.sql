-- The records of runs that have all four entities and no violation.
SELECT * FROM checked_records
WHERE run_ts IN (SELECT run_ts FROM checked_records GROUP BY ALL HAVING count(DISTINCT entity) = 4 AND sum(errors) = 0)
