SELECT row_number() OVER (ORDER BY ratings_count DESC NULLS LAST, book_id) AS rank,
       book_id, title, average_rating, ratings_count, text_reviews_count, publication_year, language_code,
       author_names, num_pages,
       coalesce(average_rating >= 3 AND publication_year BETWEEN 1950 AND 2024, false) AS shown
FROM current_books WHERE average_rating IS NOT NULL QUALIFY rank <= 1000
