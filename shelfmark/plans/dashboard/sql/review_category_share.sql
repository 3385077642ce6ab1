SELECT row_number() OVER (ORDER BY count(*) DESC, review_category) AS rank, review_category,
       count(*) AS reviews, count(*) / sum(count(*)) OVER () AS share
FROM current_reviews WHERE stars IS NOT NULL GROUP BY review_category
