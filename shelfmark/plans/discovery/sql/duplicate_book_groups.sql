WITH RECURSIVE codes AS (
    SELECT book_id, min(book_id) OVER (PARTITION BY upper(cleaned)) AS hub FROM isbn_audit
    WHERE regexp_full_match(cleaned, '\d{13}|\d{9}[\dXx]') AND NOT regexp_full_match(cleaned, '0+')
), links (book_id, other) AS (
    SELECT book_id, hub FROM codes UNION SELECT hub, book_id FROM codes
), reach (book_id, origin) AS (
    SELECT hub, hub FROM codes
    UNION
    SELECT other, origin FROM reach JOIN links USING (book_id) WHERE origin < other
)
SELECT book_id, coalesce(min(origin), book_id) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM current_books LEFT JOIN reach USING (book_id) GROUP BY book_id
