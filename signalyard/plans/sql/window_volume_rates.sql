-- uses: hot_events
SELECT * EXCLUDE (stack_traces, server_errors),
       coalesce(error_rate - lag(error_rate) OVER (PARTITION BY service_name ORDER BY window_start_ms), 0) / 300
           AS error_velocity,
       stack_traces / event_count AS stack_trace_ratio, server_errors / event_count AS server_error_rate
FROM (
    SELECT service_name, window_start_ms, count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
           count(*) FILTER (severity IN ('WARN', 'WARNING')) AS warn_count,
           count(DISTINCT trace_id) AS trace_count_distinct, count(*) FILTER (is_anomalous) AS anomaly_count,
           count(*) FILTER (is_security_flag) AS security_event_count, error_count / event_count AS error_rate,
           count(*) FILTER (has_stack_trace) AS stack_traces,
           count(*) FILTER (http_status_class = '5xx') AS server_errors
    FROM hot_events
    GROUP BY service_name, window_start_ms
)
