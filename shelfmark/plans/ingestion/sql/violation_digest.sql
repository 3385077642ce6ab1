SELECT entity, field, kind, sum(uses)::BIGINT AS violations, count(*) AS distinct_values,
       first(value ORDER BY uses DESC, value) AS commonest_value, max(uses) AS commonest_count
FROM (SELECT entity, field, kind, coalesce((record -> field)::VARCHAR, 'null') AS value, count(*) AS uses
      FROM record_violations JOIN fetched_records USING (response_id, record_idx, entity) GROUP BY ALL)
GROUP BY ALL
