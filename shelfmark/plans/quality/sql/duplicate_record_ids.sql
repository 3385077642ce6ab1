SELECT ingestion_date, entity, coalesce((record -> 'id')::VARCHAR, 'null') AS id_json,
       count(*) - 1 AS extra_count, count(DISTINCT file_id) AS files
FROM envelope_elements WHERE list_contains(json_keys(record), 'id')
GROUP BY ALL HAVING count(*) > 1
