SELECT file_id, ingestion_date, entity,
       if(json_type(document, '$.metadata.record_count') IN ('BIGINT', 'UBIGINT'),
          try_cast(document ->> '$.metadata.record_count' AS BIGINT), NULL) AS declared_count,
       document ->> '$.metadata.data_type' AS declared_type,
       if(json_type(document, '$.data') = 'ARRAY', json_array_length(document, '$.data'), NULL)::BIGINT AS actual_count,
       CASE WHEN document IS NULL THEN 'unreadable'
            WHEN actual_count IS NULL THEN 'no_data'
            WHEN declared_count IS NULL OR declared_type IS NULL THEN 'no_metadata'
            WHEN declared_type != entity THEN 'wrong_type'
            WHEN declared_count != actual_count THEN 'wrong_count'
            WHEN actual_count = 0 THEN 'empty'
            ELSE 'ok' END AS status
FROM parsed_files
