SELECT book_id, row_number() OVER (PARTITION BY book_id ORDER BY created DESC NULLS LAST, review_id) AS rank,
       review_id, user_id, stars, created AS created_at
FROM current_reviews WHERE book_id IS NOT NULL QUALIFY rank <= 100
