SELECT book_id, count(*) AS reviews, sum(stars)::BIGINT AS star_sum, avg(stars) AS mean_stars
FROM current_reviews WHERE stars IS NOT NULL AND book_id IS NOT NULL GROUP BY book_id
