-- The sorted lengths whose quantiles are estimated.
SELECT book_id, list(review_length ORDER BY review_length) AS lengths
FROM current_reviews WHERE book_id IS NOT NULL AND review_length > 0 GROUP BY book_id
