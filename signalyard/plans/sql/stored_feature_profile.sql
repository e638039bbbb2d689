-- uses: log_rows
SELECT service_name, category, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY service_name) AS service_share,
       count(*) FILTER (http_status >= 400 AND http_status < 500) AS client_errors, avg(latency_ms) AS avg_latency_ms,
       max(span_duration_ms) AS max_span_duration_ms
FROM log_rows
GROUP BY service_name, category
