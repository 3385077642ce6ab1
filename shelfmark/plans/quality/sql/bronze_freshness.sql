SELECT ingestion_date, entity, count(record_idx) AS records,
       count(record_idx) FILTER (has_field IS NOT TRUE) AS missing_stamps,
       count(*) FILTER (has_field AND stamp IS NULL) AS invalid_stamps,
       count(*) FILTER (stamp < ingestion_date) AS stale_records,
       min(stamp) AS oldest_stamp,
       records > 0 AND missing_stamps + invalid_stamps + stale_records = 0 AS is_fresh
FROM bronze_files
LEFT JOIN (SELECT file_id, record_idx, instant['ingestion_timestamp'] AS stamp,
                  list_contains(names, 'ingestion_timestamp') AS has_field
           FROM readable_elements) USING (file_id)
GROUP BY ingestion_date, entity
