WITH snapshots AS (
    SELECT *, id AS book_id, list_distinct([credit.id FOR credit IN authors]) AS credited_ids
    FROM book_records WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id, ingestion_date ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
), facts AS (
    SELECT book_id, unnest(if(len(credited_ids) > 0, credited_ids, [NULL])) AS author_id, genre_id,
           strftime(ingestion_date, '%Y%m%d')::INT AS date_id,
           if(average_rating BETWEEN 1 AND 5, average_rating, NULL) AS rating_value,
           if(ratings_count < 0, 0, ratings_count) AS rating_count,
           text_reviews_count AS review_count
    FROM snapshots LEFT JOIN genre_links USING (book_id)
)
SELECT (strptime(date_id::VARCHAR, '%Y%m%d')::DATE - DATE '1970-01-01') * 1_000_000_000_000
       + row_number() OVER (PARTITION BY date_id ORDER BY genre_id NULLS FIRST, book_id, author_id NULLS FIRST)
       AS rating_id, *
FROM facts
