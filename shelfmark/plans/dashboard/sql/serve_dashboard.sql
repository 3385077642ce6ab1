WITH chosen AS (
    SELECT * FROM gold_books WHERE average_rating >= 3.5 AND publication_year BETWEEN 1900 AND 2015
), rated AS (
    SELECT * FROM gold_reviews WHERE rating IS NOT NULL
), gains AS (
    SELECT book_id, count(*) FILTER (DATE '2024-01-25' - created_at::DATE BETWEEN 1 AND 30)
                    - count(*) FILTER (DATE '2024-01-25' - created_at::DATE BETWEEN 31 AND 60) AS gain
    FROM gold_reviews WHERE book_id IN (SELECT book_id FROM gold_books) GROUP BY book_id
)
SELECT 'overview_kpis' AS panel, unnest(['total_books', 'total_reviews', 'mean_rating', 'total_ratings']) AS item,
       NULL::INT AS rank,
       unnest([count(*), (SELECT count(*) FROM rated), avg(average_rating), coalesce(sum(ratings_count), 0)]) AS value
FROM chosen
UNION ALL SELECT 'books_by_year', publication_year::VARCHAR, NULL, count(*) FROM chosen GROUP BY 2
UNION ALL SELECT 'rating_histogram', least((round(average_rating * 100)::INT - 100) // 8, 49)::VARCHAR, NULL, count(*)
FROM chosen GROUP BY 2
UNION ALL SELECT 'top_languages', language_code, row_number() OVER (ORDER BY count(*) DESC, language_code) AS place,
       count(*)
FROM chosen WHERE language_code IS NOT NULL GROUP BY 2 QUALIFY place <= 10
UNION ALL SELECT 'books_explorer', book_id,
       row_number() OVER (ORDER BY ratings_count DESC NULLS LAST, book_id) AS place, ratings_count
FROM chosen WHERE regexp_matches(title, '(?i)^the|river') QUALIFY place <= 20
UNION ALL SELECT 'top_rated_books', book_id,
       row_number() OVER (ORDER BY average_rating DESC, ratings_count DESC, book_id) AS place, average_rating
FROM chosen WHERE ratings_count >= 1000 QUALIFY place <= 10
UNION ALL SELECT 'star_distribution', rating::VARCHAR, NULL, count(*) FROM rated GROUP BY 2
UNION ALL SELECT 'review_category_share', review_category, row_number() OVER (ORDER BY count(*) DESC, review_category),
       count(*) / sum(count(*)) OVER ()
FROM rated GROUP BY 2
UNION ALL SELECT 'daily_review_activity', created_at::DATE::VARCHAR AS written, NULL, count(*)
FROM rated WHERE created_at IS NOT NULL GROUP BY 2 QUALIFY row_number() OVER (ORDER BY written DESC) <= 30
UNION ALL SELECT 'trending_books', book_id, row_number() OVER (ORDER BY gain DESC, book_id) AS place, gain
FROM gains WHERE gain > 0 QUALIFY place <= 20
