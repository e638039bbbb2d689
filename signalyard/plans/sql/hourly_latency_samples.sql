-- uses: log_rows
SELECT service_name, date_trunc('hour', event_time) AS window_start,
       count(DISTINCT (event_minute, date_trunc('minute', inserted_at))) AS partial_count, count(*) AS total_requests,
       count(*) FILTER (is_error) AS error_count, avg(latency_ms) AS avg_latency_ms,
       list(latency_ms ORDER BY latency_ms) AS samples
FROM log_rows
GROUP BY ALL
