SELECT review_category, count(*) AS reviews FROM current_reviews WHERE stars IS NOT NULL GROUP BY review_category
