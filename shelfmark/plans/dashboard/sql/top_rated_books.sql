SELECT row_number() OVER (ORDER BY average_rating DESC, ratings_count DESC, book_id) AS rank,
       book_id, title, average_rating, ratings_count
FROM shown_books WHERE ratings_count >= 1000 QUALIFY rank <= 10
