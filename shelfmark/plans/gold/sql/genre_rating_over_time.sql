SELECT genre_id, name AS genre_name, date_trunc('month', created)::DATE AS month,
       count(*) AS reviews, count(DISTINCT book_id) AS books, avg(stars) AS mean_stars
FROM current_reviews JOIN genre_links USING (book_id) JOIN current_genres USING (genre_id)
WHERE stars IS NOT NULL AND created IS NOT NULL AND book_id IN (SELECT id FROM book_records)
GROUP BY ALL
