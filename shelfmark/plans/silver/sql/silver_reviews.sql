SELECT id AS review_id, scalar['book_id'] AS book_id, scalar['user_id'] AS user_id,
       if(number['rating'] BETWEEN 1 AND 5, trunc(number['rating']), NULL)::INT AS rating,
       regexp_replace(scalar['body'], '[\r\n\t]+', ' ', 'g') AS review_text,
       length(scalar['body']) AS review_length,
       instant['created_at'] AS created_at,
       instant['updated_at'] AS updated_at,
       try_cast(trunc(number['likes_count']) AS INT) AS likes_count,
       instant['ingestion_timestamp'] AS ingestion_timestamp,
       ingestion_date,
       review_length > 0 AS has_text,
       CASE WHEN review_length = 0 THEN 'rating_only' WHEN review_length < 100 THEN 'short'
            WHEN review_length < 500 THEN 'medium' ELSE 'long' END AS review_category
FROM daily_elements WHERE entity = 'reviews'
