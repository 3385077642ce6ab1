-- The compaction report without the number of files written, which depends on the cluster.
SELECT f.ingestion_date, f.entity, count(DISTINCT file_id) AS source_files,
       count(DISTINCT file_id) FILTER (document IS NULL) AS skipped_files, count(record_idx) AS records,
       count(DISTINCT file_id) FILTER (record_idx IS NOT NULL) AS files_represented,
       count(DISTINCT record ->> 'id') AS distinct_ids
FROM parsed_files f LEFT JOIN envelope_elements USING (file_id) GROUP BY ALL
