-- uses: red_metrics_per_minute
SELECT service_name, count(*) AS active_minutes, sum(total_requests)::BIGINT AS total_requests,
       sum(error_count)::BIGINT AS error_count, sum(total_requests) / 3600 AS requests_per_sec,
       sum(error_count) / sum(total_requests) AS error_rate,
       sum(avg_latency_ms * total_requests) / sum(total_requests) AS avg_latency_ms, max(p99_latency_ms) AS worst_p99_ms
FROM (SELECT *, (SELECT max(inserted_at) FROM stored_logs) AS as_of FROM red_metrics_per_minute)
WHERE window_start > as_of - INTERVAL 1 HOUR AND window_start <= as_of
GROUP BY service_name
