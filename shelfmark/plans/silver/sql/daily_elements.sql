-- The winning element of each entity, day and id.
SELECT * FROM readable_elements
QUALIFY row_number() OVER (
    PARTITION BY entity, ingestion_date, id
    ORDER BY instant['ingestion_timestamp'] DESC NULLS LAST, file_id DESC, record_idx DESC) = 1
