SELECT created::DATE AS review_date, count(*) AS reviews
FROM current_reviews WHERE stars IS NOT NULL AND created IS NOT NULL
GROUP BY review_date ORDER BY review_date DESC LIMIT 30
