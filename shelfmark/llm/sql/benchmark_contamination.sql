WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
),
shingled AS (
    SELECT DISTINCT is_item, id, array_to_string(words[place:place + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(words) - 4, 1))) AS place FROM worded WHERE len(words) > 0)
),
sought AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size FROM shingled WHERE is_item),
contained AS (
    SELECT id AS doc_id, count(*) / size AS containment
    FROM shingled JOIN sought USING (shingle)
    WHERE NOT is_item
    GROUP BY id, item_id, size
    HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
    coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN contained USING (doc_id)
GROUP BY doc_id
