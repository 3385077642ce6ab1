-- The elements of every readable file's data.
SELECT file_id, ingestion_date, entity, generate_subscripts(records, 1) - 1 AS record_idx, unnest(records) AS record
FROM (SELECT *, json_extract(document, '$.data[*]') AS records FROM parsed_files)
