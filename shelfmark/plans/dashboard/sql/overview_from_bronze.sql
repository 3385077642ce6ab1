SELECT count(*) AS total_books, (SELECT count(rating) FROM gold_reviews) AS total_reviews,
       avg(average_rating) AS mean_rating, coalesce(sum(ratings_count), 0)::BIGINT AS total_ratings
FROM gold_books WHERE average_rating >= 3 AND publication_year BETWEEN 1950 AND 2024
