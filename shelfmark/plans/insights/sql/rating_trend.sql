SELECT DISTINCT review_date, count(*) OVER day AS reviews, avg(stars) OVER day AS mean_stars,
       count(*) OVER week AS reviews_7d, avg(stars) OVER week AS mean_stars_7d
FROM (SELECT created::DATE AS review_date, stars FROM current_reviews WHERE stars IS NOT NULL AND created IS NOT NULL)
WINDOW day AS (PARTITION BY review_date),
       week AS (ORDER BY review_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
