SELECT * FROM silver_reviews WHERE review_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingestion_timestamp DESC NULLS LAST, ingestion_date DESC) = 1
