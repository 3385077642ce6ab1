SELECT book_id, title, isbn, publication_year, num_pages, language_code, description FROM current_books
