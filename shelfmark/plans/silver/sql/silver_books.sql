SELECT id AS book_id,
       trim(scalar['title'], ' ') AS title,
       trim(scalar['isbn'], ' ') AS isbn,
       trim(scalar['isbn13'], ' ') AS isbn13,
       [CASE WHEN json_type(credit) = 'VARCHAR' THEN credit ->> '$'
             WHEN json_type(credit -> 'name') NOT IN ('ARRAY', 'OBJECT') THEN credit ->> 'name' END
        FOR credit IN credits] AS author_names,
       [if(json_type(credit -> 'id') IN ('ARRAY', 'OBJECT'), NULL, credit ->> 'id') FOR credit IN credits]
       AS author_ids,
       if(number['average_rating'] BETWEEN 1 AND 5, number['average_rating'], NULL) AS average_rating,
       if(try_cast(trunc(number['ratings_count']) AS BIGINT) < 0, 0,
          try_cast(trunc(number['ratings_count']) AS BIGINT)) AS ratings_count,
       try_cast(trunc(number['text_reviews_count']) AS BIGINT) AS text_reviews_count,
       if(trunc(number['publication_year']) BETWEEN 1000 AND 2100, trunc(number['publication_year']), NULL)::INT
           AS publication_year,
       try_cast(trunc(number['publication_month']) AS INT) AS publication_month,
       try_cast(trunc(number['publication_day']) AS INT) AS publication_day,
       trim(scalar['publisher'], ' ') AS publisher,
       regexp_replace(scalar['description'], '[\r\n\t]+', ' ', 'g') AS description,
       scalar['image_url'] AS image_url,
       try_cast(trunc(number['num_pages']) AS INT) AS num_pages,
       nullif(scalar['language_code'], '') AS language_code,
       instant['ingestion_timestamp'] AS ingestion_timestamp,
       ingestion_date,
       length(isbn) = 10 OR length(isbn13) = 13 AS is_valid_isbn
FROM (SELECT *, if(json_type(record -> 'authors') = 'ARRAY', json_extract(record, '$.authors[*]'), NULL) AS credits
      FROM daily_elements WHERE entity = 'books')
