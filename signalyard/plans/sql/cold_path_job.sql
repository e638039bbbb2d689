-- uses: cold_log_rows
SELECT service_name, date_trunc('minute', event_time) AS window_start, count(*) AS total_requests,
       count(*) FILTER (severity IN ('ERROR', 'CRITICAL', 'FATAL')) AS error_count, avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms,
       count(*) FILTER (date_trunc('second', event_time) + INTERVAL 168 HOURS > last_insert) AS logs_kept
FROM (
    SELECT *, (SELECT max(inserted_at) FROM stored_logs) AS last_insert,
           json_extract(TRY_CAST(ml_features AS JSON), '$.latency_ms')::VARCHAR AS field,
           coalesce(TRY_CAST(field AS DOUBLE),
                    TRY_CAST(regexp_extract(field, '^"([+-]?(\d+\.?\d*|\.\d+))"$', 1) AS DOUBLE), 0) AS latency_ms
    FROM (FROM stored_logs UNION ALL BY NAME FROM cold_log_rows)
)
WHERE date_trunc('minute', event_time) + INTERVAL 720 HOURS > last_insert
GROUP BY ALL
