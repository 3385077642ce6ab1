SELECT author_id, publication_year, count(*) AS books,
       sum(count(*)) OVER (PARTITION BY author_id ORDER BY publication_year)::BIGINT AS books_so_far
FROM author_credits WHERE publication_year IS NOT NULL GROUP BY author_id, publication_year
