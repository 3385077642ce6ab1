WITH usable AS (
    SELECT *, max(ingestion_timestamp) OVER (
        ORDER BY ingestion_date RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING) AS watermark
    FROM review_records WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL
)
SELECT id AS review_id, record_id, book_id, user_id, rating, likes_count,
       timezone('UTC', ingestion_timestamp) AS ingestion_timestamp, ingestion_date
FROM usable WHERE watermark IS NULL OR usable.ingestion_timestamp > watermark
QUALIFY row_number() OVER (PARTITION BY id ORDER BY usable.ingestion_timestamp DESC, record_id DESC) = 1
