SELECT stars, count(*) AS reviews, avg(review_length) AS mean_length,
       quantile_cont(review_length, 0.5) AS median_length, quantile_cont(review_length, 0.9) AS p90_length
FROM current_reviews WHERE stars IS NOT NULL AND body IS NOT NULL GROUP BY stars
