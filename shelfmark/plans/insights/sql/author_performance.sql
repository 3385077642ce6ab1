SELECT author_id, name, count(book_id) AS books, avg(b.average_rating) AS mean_rating,
       sum(b.average_rating * b.ratings_count) / nullif(sum(b.ratings_count) FILTER (b.average_rating IS NOT NULL), 0)
           AS weighted_rating,
       coalesce(sum(b.ratings_count), 0)::BIGINT AS total_ratings, coalesce(sum(written), 0)::BIGINT AS reviews
FROM current_authors LEFT JOIN author_credits b USING (author_id)
LEFT JOIN (SELECT book_id, count(*) AS written FROM current_reviews GROUP BY book_id) USING (book_id)
GROUP BY ALL
