-- The books that the popularity sample is drawn from.
SELECT book_id, title, average_rating, ratings_count, text_reviews_count FROM shown_books WHERE ratings_count > 100
