SELECT count(*) AS total_books, (SELECT count(stars) FROM current_reviews) AS total_reviews,
       avg(average_rating) AS mean_rating, coalesce(sum(ratings_count), 0)::BIGINT AS total_ratings
FROM shown_books
