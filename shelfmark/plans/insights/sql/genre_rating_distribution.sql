SELECT genre_id, stars, count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY genre_id) AS share
FROM current_reviews JOIN genre_links USING (book_id) WHERE stars IS NOT NULL GROUP BY genre_id, stars
