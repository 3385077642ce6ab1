SELECT book_id, count(*) AS reviews, sum(greatest(likes_count, 0))::BIGINT AS likes,
       count(*) FILTER (body != '') AS reviews_with_text, reviews_with_text / reviews AS text_share
FROM current_reviews WHERE book_id IS NOT NULL GROUP BY book_id
