SELECT id AS genre_id, trim(name, ' ') AS name, parent_id
FROM genre_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
