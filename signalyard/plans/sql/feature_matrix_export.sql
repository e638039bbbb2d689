-- uses: window_measures, window_category_shares
SELECT service_name, window_start_ms,
       [event_count, error_count, warn_count, trace_count_distinct, error_rate, error_velocity, stack_trace_ratio,
        server_error_rate, latency_avg_ms, latency_p50_ms, latency_p95_ms, latency_p99_ms, latency_p99_p50_ratio,
        gc_event_count, gc_pause_max_ms, gc_pause_avg_ms, connection_failure_count, connection_wait_avg_ms, retry_total,
        severity_entropy, exception_type_cardinality, log_body_size_avg_bytes, log_body_size_p95_bytes]
           || shares || [security_event_count] AS features,
       anomaly_count
FROM window_measures
JOIN (
    SELECT service_name, window_start_ms, list(category_share ORDER BY category_no) AS shares
    FROM window_category_shares
    GROUP BY ALL
) USING (service_name, window_start_ms)
