SELECT book_id, credit.id AS author_id, author_idx, credit.name AS credited_name
FROM (SELECT id AS book_id, unnest(authors) AS credit, generate_subscripts(authors, 1) - 1 AS author_idx
      FROM latest_books)
WHERE credit.id IS NOT NULL AND credit.id NOT IN (SELECT author_id FROM current_authors)
QUALIFY row_number() OVER (PARTITION BY book_id, credit.id ORDER BY author_idx) = 1
