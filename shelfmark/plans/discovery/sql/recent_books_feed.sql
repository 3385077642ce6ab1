SELECT place // 100 + 1 AS page, place % 100 + 1 AS slot, book_id, title, ingestion_timestamp
FROM (SELECT *, row_number() OVER (ORDER BY ingestion_timestamp DESC, book_id) - 1 AS place
      FROM current_books WHERE ingestion_timestamp > TIMESTAMP '2024-01-25')
