WITH fetches AS (
    SELECT id AS book_id, timezone('UTC', ingestion_timestamp) AS valid_from,
           {'title': trim(title, ' '),
            'publication_year': if(publication_year BETWEEN 1000 AND 2100, publication_year, NULL),
            'num_pages': num_pages,
            'language_code': nullif(language_code, '')} AS state
    FROM book_records WHERE id IS NOT NULL AND ingestion_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingestion_timestamp ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM fetches QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY book_id ORDER BY valid_from)
)
SELECT book_id, row_number() OVER history AS version,
       state.title, state.publication_year, state.num_pages, state.language_code,
       valid_from, lead(valid_from) OVER history AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW history AS (PARTITION BY book_id ORDER BY valid_from)
