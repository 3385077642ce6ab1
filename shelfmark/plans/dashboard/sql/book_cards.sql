SELECT book_id, title || ' (' || publication_year || ')' AS heading,
       if(author_names IS NULL, 'Unknown', coalesce(array_to_string(author_names, ', '), '')) AS authors,
       language_code, num_pages, average_rating, ratings_count, text_reviews_count
FROM shown_books
