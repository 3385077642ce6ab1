SELECT lookup_id, request.book_id, book.book_id IS NOT NULL AS found, title, isbn, publisher, author_names,
       average_rating, ratings_count, publication_year, num_pages, language_code, description
FROM book_lookups request LEFT JOIN current_books book ON book.book_id = request.book_id
