WITH declared (entity, fields) AS (
    VALUES ('books', ['title', 'isbn', 'isbn13', 'authors', 'average_rating', 'ratings_count', 'text_reviews_count',
                      'publication_year', 'publication_month', 'publication_day', 'publisher', 'description',
                      'image_url', 'num_pages', 'language_code']),
           ('authors', ['name', 'about', 'born_at', 'hometown', 'image_url', 'works_count', 'average_rating',
                        'ratings_count']),
           ('reviews', ['book_id', 'user_id', 'rating', 'body', 'created_at', 'updated_at', 'likes_count']),
           ('genres', ['name', 'description', 'parent_id'])
), days AS (
    SELECT ingestion_date, entity, fields || ['id', 'ingestion_timestamp', 'source'] AS expected,
           count(*) AS records, flatten(list(list_distinct(json_keys(record)))) AS sent
    FROM envelope_elements JOIN declared USING (entity) WHERE json_type(record) = 'OBJECT' GROUP BY ALL
)
SELECT ingestion_date, entity, field, if(list_contains(expected, field), 'missing', 'new') AS status, records,
       len([name FOR name IN sent IF name = field]) AS records_with_field
FROM (SELECT *, unnest(list_distinct(expected || sent)) AS field FROM days)
WHERE list_contains(expected, field) != list_contains(sent, field)
