SELECT book_id, count(*) FILTER (stars <= 2) AS negative, count(*) FILTER (stars = 3) AS neutral,
       count(*) FILTER (stars >= 4) AS positive, positive / count(*) AS positive_share
FROM current_reviews WHERE stars IS NOT NULL AND book_id IS NOT NULL GROUP BY book_id
