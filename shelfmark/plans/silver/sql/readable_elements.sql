-- Envelope elements with maps from field name to the text, number or UTC instant that it can be read as.
SELECT *,
       map(names, [if(json_type(record -> name) IN ('ARRAY', 'OBJECT'), NULL, record ->> name) FOR name IN names])
       AS scalar,
       scalar['id'] AS id,
       map(names, [CASE WHEN json_type(record -> name) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                          OR regexp_full_match(record ->> name, '[+-]?\d+(\.\d+)?')
                        THEN try_cast(record ->> name AS DOUBLE) END FOR name IN names]) AS number,
       map(names, [CASE WHEN regexp_full_match(
                            text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                        THEN timezone('UTC', try_cast(regexp_replace(text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) END
                   FOR text IN [record ->> name FOR name IN names]]) AS instant
FROM (SELECT *, list_distinct(json_keys(record)) AS names FROM envelope_elements)
