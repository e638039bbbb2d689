-- uses: hot_events
SELECT partition_no, record_offset, event_time_ms, service_name, severity, trace_id, span_id, anomaly_reason,
       is_anomalous, is_security_flag, has_features, latency_ms, retry_attempt, has_gc_event
FROM hot_events
