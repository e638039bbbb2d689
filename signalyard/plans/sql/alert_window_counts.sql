-- uses: hot_events
SELECT service_name, minute_ms AS window_start_ms, count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
       count(*) FILTER (is_security_flag) AS security_events,
       count(*) FILTER (connection_failure) AS connection_failures, count(*) FILTER (has_gc_event) AS gc_events,
       error_count / event_count AS error_rate
FROM hot_events
GROUP BY service_name, minute_ms
