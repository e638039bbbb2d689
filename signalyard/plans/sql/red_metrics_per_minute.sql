-- uses: log_rows
SELECT service_name, event_minute AS window_start, count(*) AS total_requests,
       count(*) FILTER (is_error) AS error_count, avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM log_rows
GROUP BY ALL
