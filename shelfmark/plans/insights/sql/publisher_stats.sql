SELECT publisher, count(*) AS titles, avg(average_rating) AS mean_rating,
       coalesce(sum(ratings_count), 0)::BIGINT AS total_ratings,
       total_ratings / nullif(sum(total_ratings) OVER (), 0) AS ratings_share
FROM current_books WHERE publisher != '' GROUP BY publisher
