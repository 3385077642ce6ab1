SELECT search_id, author_id, name, book_id, title
FROM saved_searches JOIN current_authors ON contains(lower(name), lower(trim(term, ' ')))
LEFT JOIN author_credits USING (author_id)
WHERE kind = 'author' AND trim(term, ' ') != ''
