SELECT genre_id, name AS genre_name,
       row_number() OVER (PARTITION BY genre_id ORDER BY average_rating DESC, ratings_count DESC, book_id) AS rank,
       book_id, title, average_rating, ratings_count
FROM current_books JOIN genre_links USING (book_id) JOIN current_genres USING (genre_id)
WHERE average_rating IS NOT NULL AND ratings_count >= 1000 QUALIFY rank <= 10
