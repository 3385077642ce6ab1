WITH volumes AS (
    SELECT book_id,
           count(*) FILTER (DATE '2024-02-01' - created::DATE BETWEEN 1 AND 30) AS recent_reviews,
           count(*) FILTER (DATE '2024-02-01' - created::DATE BETWEEN 31 AND 60) AS previous_reviews,
           recent_reviews - previous_reviews AS gain
    FROM current_reviews GROUP BY book_id
)
SELECT row_number() OVER (ORDER BY gain DESC, book_id) AS rank, book_id, title, recent_reviews, previous_reviews, gain
FROM volumes JOIN current_books USING (book_id) WHERE gain > 0 QUALIFY rank <= 20
