SELECT id AS author_id, trim(name, ' ') AS name, born_at, works_count, average_rating, ratings_count
FROM author_records WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
