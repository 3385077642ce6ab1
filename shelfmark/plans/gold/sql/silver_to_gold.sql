SELECT 'fact_book_ratings' AS table_name, count(*) AS row_count,
       count(book_id) FILTER (book_id NOT IN (SELECT book_id FROM dim_book)) AS unknown_books,
       count(author_id) FILTER (author_id NOT IN (SELECT author_id FROM dim_author)) AS unknown_authors,
       count(genre_id) FILTER (genre_id NOT IN (SELECT genre_id FROM dim_genre)) AS unknown_genres,
       count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM dim_time)) AS unknown_dates
FROM fact_book_ratings
UNION ALL
SELECT 'fact_reviews', count(*), count(book_id) FILTER (book_id NOT IN (SELECT book_id FROM dim_book)), 0, 0,
       count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM dim_time))
FROM fact_reviews
UNION ALL SELECT 'dim_book', count(*), 0, 0, 0, 0 FROM dim_book
UNION ALL SELECT 'dim_author', count(*), 0, 0, 0, 0 FROM dim_author
UNION ALL SELECT 'dim_genre', count(*), 0, 0, 0, 0 FROM dim_genre
UNION ALL SELECT 'dim_time', count(*), 0, 0, 0, 0 FROM dim_time
