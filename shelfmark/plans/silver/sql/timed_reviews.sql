-- Every landed review with its two time texts read as UTC instants.
SELECT * EXCLUDE (instants), instants[1] AS created, instants[2] AS updated
FROM (SELECT *,
             [CASE WHEN regexp_full_match(
                       text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                   THEN timezone('UTC', try_cast(regexp_replace(text, '(T[\d:.]+)$', '\1Z') AS TIMESTAMPTZ)) END
              FOR text IN [created_at, updated_at]] AS instants
      FROM review_records)
