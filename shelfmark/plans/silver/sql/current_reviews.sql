SELECT *, id AS review_id, if(rating BETWEEN 1 AND 5, trunc(rating), NULL)::INT AS stars,
       length(body) AS review_length,
       CASE WHEN review_length = 0 THEN 'rating_only' WHEN review_length < 100 THEN 'short'
            WHEN review_length < 500 THEN 'medium' ELSE 'long' END AS review_category
FROM timed_reviews WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
