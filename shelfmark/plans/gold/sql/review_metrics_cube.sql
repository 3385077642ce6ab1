WITH cells AS (
    SELECT quarter, genre_id, language_code, review_id, stars
    FROM (SELECT review_id, stars,
                 coalesce(strftime(created, '%Y-Q') || quarter(created), 'unknown') AS quarter,
                 coalesce(genre_id, 'unknown') AS genre_id,
                 coalesce(language_code, 'unknown') AS language_code
          FROM current_reviews LEFT JOIN current_books USING (book_id) LEFT JOIN genre_links USING (book_id)
          WHERE stars IS NOT NULL)
    GROUP BY review_id, stars, CUBE (quarter, genre_id, language_code)
)
SELECT quarter, genre_id, language_code, count(*) AS reviews, avg(stars) AS mean_stars FROM cells GROUP BY ALL
