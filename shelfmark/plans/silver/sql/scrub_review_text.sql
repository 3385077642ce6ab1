SELECT review_id, coalesce(user_id, 'unknown') AS user_id,
       regexp_replace(spaced, '[\p{Cc}\p{Cf}]', '', 'g') AS review_text,
       length(spaced) - length(review_text) AS removed_chars,
       coalesce(likes_count, 0) AS likes_count
FROM (SELECT *, regexp_replace(coalesce(body, ''), '[\r\n\t]+', ' ', 'g') AS spaced FROM current_reviews)
