SELECT author_id, name, try_cast(regexp_extract(born_at, '^\d{4}-\d\d-\d\d$') AS DATE) AS born_at,
       works_count, average_rating
FROM current_authors
