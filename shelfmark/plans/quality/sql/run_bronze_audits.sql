SELECT *, failures = 0 AS passed, bool_and(failures = 0) OVER () AS all_passed
FROM (SELECT 'bronze_envelope_audit' AS check_name, count(*) AS failures FROM bronze_envelope_audit WHERE status != 'ok'
      UNION ALL SELECT 'bronze_freshness', count(*) FROM bronze_freshness WHERE NOT is_fresh
      UNION ALL SELECT 'duplicate_record_ids', count(*) FROM duplicate_record_ids
      UNION ALL SELECT 'schema_drift', count(*) FROM schema_drift)
