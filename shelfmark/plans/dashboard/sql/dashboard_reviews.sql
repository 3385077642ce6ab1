SELECT review_id, book_id, stars AS rating, review_length, review_category, created AS created_at, likes_count
FROM current_reviews WHERE stars IS NOT NULL
