SELECT book_id, field, cleaned,
       CASE coalesce(length(cleaned), 0) WHEN 10 THEN 'isbn10' WHEN 13 THEN 'isbn13' WHEN 0 THEN 'missing'
            ELSE 'other' END AS kind,
       CASE WHEN regexp_full_match(cleaned, '\d{9}[\dXx]')
            THEN list_sum([coalesce(try_cast(cleaned[i] AS INT), 10) * (11 - i) FOR i IN range(1, 11)]) % 11 = 0
            WHEN regexp_full_match(cleaned, '\d{13}')
            THEN list_sum([try_cast(cleaned[i] AS INT) * if(i % 2 = 1, 1, 3) FOR i IN range(1, 14)]) % 10 = 0
            ELSE false END AS is_valid
FROM (SELECT id AS book_id, unnest(['isbn', 'isbn13']) AS field,
             regexp_replace(unnest([isbn, isbn13]), '[\t-\r\x85\pZ-]', '', 'g') AS cleaned
      FROM latest_books)
