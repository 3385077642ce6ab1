WITH specs (entity, field, required, types, rule) AS (
    VALUES ('books', 'id', true, ['integer', 'string'], NULL),
           ('books', 'title', true, ['string'], NULL),
           ('books', 'isbn', true, ['string'], 'isbn'),
           ('books', 'authors', true, NULL, NULL),
           ('books', 'average_rating', false, ['integer', 'fraction'], 'rating'),
           ('books', 'ratings_count', false, ['integer'], 'count'),
           ('books', 'publication_year', false, ['integer', 'string'], NULL),
           ('authors', 'id', true, ['integer', 'string'], NULL),
           ('authors', 'name', true, ['string'], NULL),
           ('authors', 'works_count', false, ['integer'], 'count'),
           ('reviews', 'id', true, ['integer', 'string'], NULL),
           ('reviews', 'book_id', true, ['integer', 'string'], NULL),
           ('reviews', 'rating', true, ['integer', 'fraction'], 'rating'),
           ('reviews', 'likes_count', false, ['integer'], 'count'),
           ('genres', 'id', true, ['integer', 'string'], NULL),
           ('genres', 'name', true, ['string'], NULL)
), typed AS (
    SELECT *, record ->> field AS text,
           CASE json_type(record -> field)
               WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'BOOLEAN' THEN 'integer'
               WHEN 'DOUBLE' THEN if(regexp_full_match(text, '-?\d+'), 'integer', 'fraction')
               WHEN 'VARCHAR' THEN 'string' WHEN 'ARRAY' THEN 'other' WHEN 'OBJECT' THEN 'other'
           END AS type,
           CASE
               WHEN json_type(record -> field) = 'BOOLEAN' THEN (text = 'true')::INT
               WHEN type IN ('integer', 'fraction')
                 OR regexp_full_match(text, if(rule = 'count', '[+-]?\d+', '[+-]?\d+(\.\d+)?'))
               THEN try_cast(text AS DOUBLE)
           END AS number
    FROM fetched_records JOIN specs USING (entity)
)
SELECT * FROM (
    SELECT response_id, record_idx, entity, field, unnest([
        CASE WHEN required AND type IS NULL THEN 'missing' END,
        CASE WHEN NOT list_contains(types, type) THEN 'type' END,
        CASE WHEN type IS NULL OR rule IS NULL THEN NULL
             WHEN rule = 'isbn' THEN if(length(text) IN (0, 10, 13), NULL, 'rule')
             WHEN number IS NULL THEN 'rule_error'
             WHEN rule = 'rating' AND number NOT BETWEEN 1 AND 5 THEN 'rule'
             WHEN rule = 'count' AND trunc(number) < 0 THEN 'rule' END
    ]) AS kind
    FROM typed)
WHERE kind IS NOT NULL
