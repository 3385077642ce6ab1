-- The star is rebuilt from scratch as of every landing day, and each build is compared with the one before.
WITH RECURSIVE steps AS (
    SELECT ingestion_date AS upto, row_number() OVER (ORDER BY ingestion_date) AS step
    FROM (SELECT ingestion_date FROM book_records UNION SELECT ingestion_date FROM author_records
          UNION SELECT ingestion_date FROM review_records UNION SELECT ingestion_date FROM genre_records)
), fetched AS (
    SELECT 'dim_book' AS table_name, id, ingestion_date, ingestion_timestamp, record_id, NULL::DATE AS day,
           NULL::VARCHAR AS parent_id,
           json_array(trim(title, ' '), trim(isbn, ' '), num_pages, nullif(language_code, ''),
                      if(publication_year BETWEEN 1000 AND 2100, publication_year, NULL),
                      regexp_replace(description, '[\r\n\t]+', ' ', 'g')) AS content
    FROM book_records
    UNION ALL SELECT 'dim_author', id, ingestion_date, ingestion_timestamp, record_id, NULL, NULL,
           json_array(trim(name, ' '), try_cast(regexp_extract(born_at, '^\d{4}-\d\d-\d\d$') AS DATE), works_count,
                      average_rating)
    FROM author_records
    UNION ALL SELECT 'dim_genre', id, ingestion_date, ingestion_timestamp, record_id, NULL, parent_id,
           json_array(trim(name, ' '), parent_id)
    FROM genre_records
    UNION ALL SELECT 'fact_reviews', id, ingestion_date, ingestion_timestamp, record_id, created::DATE, NULL,
           json_array(book_id, user_id, created::DATE, if(rating BETWEEN 1 AND 5, trunc(rating), NULL), likes_count,
                      length(body))
    FROM timed_reviews
), kept AS (
    SELECT * FROM fetched JOIN steps ON ingestion_date <= upto WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY step, table_name, id ORDER BY ingestion_timestamp DESC NULLS LAST, record_id DESC) = 1
), descent (step, table_name, id, root, depth) AS (
    SELECT step, table_name, id, id, 0 FROM kept own
    WHERE table_name = 'dim_genre' AND NOT EXISTS (
        SELECT 1 FROM kept WHERE step = own.step AND table_name = own.table_name AND id = own.parent_id)
    UNION ALL
    SELECT step, table_name, kept.id, root, depth + 1
    FROM descent JOIN kept USING (step, table_name) WHERE parent_id = descent.id
), spans AS (
    SELECT step, generate_series(min(day), max(day), INTERVAL 1 DAY) AS days
    FROM (SELECT ingestion_date, ingestion_date AS day FROM book_records
          UNION SELECT ingestion_date, unnest([ingestion_date, created::DATE]) FROM timed_reviews)
    JOIN steps ON ingestion_date <= upto GROUP BY step
), builds AS (
    SELECT step, table_name, id, coalesce(day::VARCHAR, '') AS day, concat(content, root, '/', depth) AS content
    FROM kept LEFT JOIN descent USING (step, table_name, id)
    UNION ALL SELECT step, 'dim_time', unnest(days)::VARCHAR, '', '' FROM spans
    UNION ALL SELECT step, 'fact_book_ratings', rating_id::VARCHAR, date_id::VARCHAR, ''
    FROM fact_book_ratings JOIN steps ON date_id <= strftime(upto, '%Y%m%d')::INT
), compared AS (
    SELECT *, lag(content) OVER history AS earlier, lag(day) OVER history AS earlier_day
    FROM builds WINDOW history AS (PARTITION BY table_name, id ORDER BY step)
)
SELECT upto AS ingestion_date, table_name, count(id) - count(earlier) AS inserted,
       count(*) FILTER (earlier != content) AS updated, count(id) AS row_count,
       coalesce(list_unique(flatten(list([day, earlier_day])
           FILTER (table_name LIKE 'fact%' AND earlier IS DISTINCT FROM content))), 0)::BIGINT AS changed_dates
FROM (SELECT *, unnest(['dim_book', 'dim_author', 'dim_genre', 'dim_time', 'fact_book_ratings', 'fact_reviews'])
             AS table_name FROM steps)
LEFT JOIN compared USING (step, table_name) GROUP BY upto, table_name
