WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingled AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[place:place + 3], ' ') FOR place IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingled),
linked AS (
    SELECT own.doc_id, other.doc_id AS partner
    FROM sized AS own JOIN sized AS other ON own.shingle = other.shingle AND own.doc_id != other.doc_id
    GROUP BY own.doc_id, other.doc_id, own.size, other.size
    HAVING 100 * count(*) >= 85 * (own.size + other.size - count(*))
),
reached AS (
    SELECT doc_id AS origin, doc_id FROM documents
    UNION
    SELECT origin, partner FROM reached JOIN linked USING (doc_id)
)
SELECT doc_id,
    (SELECT count(*) FROM shingled WHERE shingled.doc_id = documents.doc_id) AS n_shingles,
    (SELECT min(reached.doc_id) FROM reached WHERE origin = documents.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE linked.doc_id = documents.doc_id) AS n_links
FROM documents
