SELECT review_id, book_id, ingestion_date, if(book_id IS NULL, 'no_book_id', 'unknown_book') AS reason
FROM current_reviews r WHERE NOT EXISTS (SELECT 1 FROM book_records b WHERE b.id = r.book_id)
