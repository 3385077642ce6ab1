WITH ranked AS (
    SELECT *, if(entity = 'genres', NULL, instant['ingestion_timestamp']) AS fetched,
           row_number() OVER (
               PARTITION BY entity, ingestion_date, id
               ORDER BY if(entity = 'genres', trim(scalar['name'], ' '), NULL) NULLS LAST,
                        fetched DESC NULLS LAST, file_id DESC, record_idx DESC) = 1 AS in_silver
    FROM readable_elements
), kept AS (
    SELECT entity, id, file_id AS gold_file_id, record_idx AS gold_position FROM ranked WHERE in_silver
    QUALIFY row_number() OVER (PARTITION BY entity, id ORDER BY fetched DESC NULLS LAST, ingestion_date DESC) = 1
)
SELECT file_id, record_idx AS position, entity, ingestion_date, id,
       CASE WHEN file_id = gold_file_id AND record_idx = gold_position THEN 'gold'
            WHEN in_silver THEN 'silver' ELSE 'bronze' END AS reached,
       gold_file_id, gold_position
FROM ranked LEFT JOIN kept USING (entity, id) WHERE entity IN ('books', 'authors', 'reviews', 'genres')
