SELECT file_id, record_idx, ingestion_date, record ->> 'id' AS book_id, record ->> 'image_url' AS image_url,
       record ->> 'binding' AS binding, record ->> 'cover_url' AS cover_url
FROM envelope_elements WHERE entity = 'books' AND json_type(record) = 'OBJECT'
