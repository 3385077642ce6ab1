SELECT user_id, count(*) AS reviews, count(DISTINCT book_id) AS books, count(DISTINCT created::DATE) AS active_days,
       min(created) AS first_review_at, max(created) AS last_review_at, avg(stars) AS mean_stars
FROM current_reviews WHERE user_id IS NOT NULL GROUP BY user_id
