SELECT publication_year, count(*) AS books FROM shown_books GROUP BY ALL
