SELECT * FROM silver_books WHERE book_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY ingestion_timestamp DESC NULLS LAST, ingestion_date DESC) = 1
