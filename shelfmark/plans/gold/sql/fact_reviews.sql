SELECT review_id, book_id, user_id, strftime(created, '%Y%m%d')::INT AS date_id, stars AS rating, likes_count,
       review_length, review_length > 0 AS has_text
FROM current_reviews
