SELECT * FROM current_books WHERE average_rating >= 3 AND publication_year BETWEEN 1950 AND 2024
