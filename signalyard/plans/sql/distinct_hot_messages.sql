-- uses: hot_events
SELECT DISTINCT ON (record_value) service_name, trace_id, span_id, severity, is_anomalous FROM hot_events
