WITH RECURSIVE family (head, genre_id) AS (
    SELECT genre_id, genre_id FROM current_genres
    UNION
    SELECT head, child.genre_id FROM family JOIN current_genres child ON child.parent_id = family.genre_id
), family_books AS (
    SELECT DISTINCT head, book_id FROM family JOIN genre_links USING (genre_id)
)
SELECT head AS genre_id, family_size, count(DISTINCT book_id) AS books, count(stars) AS reviews,
       avg(stars) AS mean_stars
FROM (SELECT head, count(*) AS family_size FROM family GROUP BY head)
LEFT JOIN family_books USING (head) LEFT JOIN current_reviews USING (book_id)
GROUP BY ALL
