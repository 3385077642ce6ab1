-- Bronze files; document is the content if it is one JSON object.
SELECT file_id, ingestion_date, entity,
       CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content::JSON END AS document
FROM bronze_files
