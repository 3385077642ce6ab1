SELECT row_number() OVER (ORDER BY created DESC NULLS LAST, review_id) AS rank,
       review_id, book_id, user_id, stars, created AS created_at
FROM current_reviews QUALIFY rank <= 500
