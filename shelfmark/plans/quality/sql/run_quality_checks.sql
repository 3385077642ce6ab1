SELECT *, failures = 0 AS passed, bool_and(failures = 0) OVER () AS all_passed
FROM (SELECT 'orphan_reviews' AS check_name, count(*) AS failures FROM orphan_reviews
      UNION ALL SELECT 'orphan_book_authors', count(*) FROM orphan_book_authors
      UNION ALL SELECT 'date_checks', count(*) FROM date_checks
      UNION ALL SELECT 'isbn_audit', count(*) FROM isbn_audit WHERE NOT is_valid AND kind != 'missing'
      UNION ALL SELECT 'row_count_anomalies', count(*) FROM row_count_anomalies WHERE is_anomaly
      UNION ALL SELECT 'null_rate_check', count(*) FROM null_rate_check WHERE NOT passed
      UNION ALL SELECT 'expectation_suite', count(*) FROM expectation_suite WHERE NOT success
      UNION ALL SELECT 'silver_freshness', count(*) FROM silver_freshness WHERE NOT is_fresh)
