SELECT *, unnest(credited_ids) AS author_id FROM current_books
