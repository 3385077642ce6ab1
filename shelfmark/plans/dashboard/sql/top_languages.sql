SELECT row_number() OVER (ORDER BY count(*) DESC, language_code) AS rank, language_code, count(*) AS books
FROM shown_books WHERE language_code IS NOT NULL GROUP BY language_code QUALIFY rank <= 10
