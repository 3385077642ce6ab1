WITH monthly AS (
    SELECT genre_id, date_trunc('month', created)::DATE AS month, count(*) AS reviews
    FROM current_reviews JOIN genre_links USING (book_id) WHERE created IS NOT NULL GROUP BY ALL
)
SELECT m.*, rank() OVER (PARTITION BY m.month ORDER BY m.reviews DESC) AS rank,
       m.reviews - coalesce(earlier.reviews, 0) AS review_change
FROM monthly m
LEFT JOIN monthly earlier ON earlier.genre_id = m.genre_id AND earlier.month = m.month - INTERVAL 1 MONTH
