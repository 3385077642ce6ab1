SELECT DISTINCT book_id, genre_id FROM book_genres WHERE book_id IS NOT NULL AND genre_id IS NOT NULL
