SELECT book_id, title, language_code, average_rating,
       count(review_id) AS review_count, count(rating) AS rated_reviews, avg(rating) AS mean_stars
FROM gold_books LEFT JOIN gold_reviews USING (book_id) GROUP BY ALL
