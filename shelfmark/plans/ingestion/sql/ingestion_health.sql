WITH requests AS (
    SELECT run_ts::DATE AS run_date, endpoint AS entity, count(*) AS responses,
           count(*) FILTER (coalesce(http_status, 0) != 200) AS failed_responses,
           floor(max(epoch_us(fetched_at) - epoch_us(run_ts)) / 1e6)::BIGINT AS max_delay_seconds
    FROM parsed_responses WHERE endpoint IN ('books', 'authors', 'reviews', 'genres') GROUP BY ALL
), contents AS (
    SELECT run_ts::DATE AS run_date, entity, count(*) AS total, count(*) FILTER (errors > 0) AS bad
    FROM checked_records GROUP BY ALL
)
SELECT run_date, entity, responses, failed_responses,
       coalesce(total, 0) AS records, coalesce(bad, 0) AS invalid_records,
       bad / total AS error_rate, (total - bad) / total AS quality_score,
       quality_score - lag(quality_score) OVER (PARTITION BY entity ORDER BY run_date) AS score_change,
       max_delay_seconds
FROM requests LEFT JOIN contents USING (run_date, entity)
