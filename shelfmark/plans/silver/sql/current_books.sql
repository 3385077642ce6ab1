SELECT id AS book_id, trim(title, ' ') AS title, trim(isbn, ' ') AS isbn, trim(publisher, ' ') AS publisher,
       [credit.name FOR credit IN authors] AS author_names,
       list_distinct([credit.id FOR credit IN authors]) AS credited_ids,
       if(average_rating BETWEEN 1 AND 5, average_rating, NULL) AS average_rating,
       if(ratings_count < 0, 0, ratings_count) AS ratings_count,
       text_reviews_count, num_pages,
       if(publication_year BETWEEN 1000 AND 2100, publication_year, NULL) AS publication_year,
       nullif(language_code, '') AS language_code,
       regexp_replace(description, '[\r\n\t]+', ' ', 'g') AS description,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp
FROM latest_books
