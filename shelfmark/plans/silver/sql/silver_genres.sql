SELECT scalar['id'] AS genre_id, min(trim(scalar['name'], ' ')) AS name, ingestion_date
FROM readable_elements WHERE entity = 'genres' GROUP BY ALL
