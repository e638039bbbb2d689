-- uses: log_rows
SELECT event_date, service_name, count(*) AS row_count, count(DISTINCT trace_id) FILTER (trace_id != '') AS trace_count,
       min(event_time) AS first_event, max(event_time) AS last_event, sum(strlen(body))::BIGINT AS body_bytes
FROM log_rows
GROUP BY ALL
