-- uses: log_rows, hot_events
SELECT service_name, minute_ms AS window_start_ms, count(*) AS total_requests, count(*) FILTER (is_hot) AS hot_requests,
       count(*) FILTER (is_error) AS error_count, avg(latency_ms) AS avg_latency_ms,
       quantile_cont(latency_ms, 0.95) AS p95_latency_ms, quantile_cont(latency_ms, 0.99) AS p99_latency_ms
FROM (
    SELECT service_name, minute_ms, is_error, latency_ms, true AS is_hot FROM hot_events
    UNION ALL SELECT service_name, epoch_ms(event_minute), is_error, latency_ms, false FROM log_rows
)
GROUP BY ALL
