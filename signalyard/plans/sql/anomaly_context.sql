-- uses: hot_events
SELECT service_name, window_start_ms,
       row_number() OVER (PARTITION BY service_name, window_start_ms
                          ORDER BY event_time DESC, trace_id, severity, body, ml_features)::INT AS position_no,
       event_time, trace_id, severity, body, ml_features
FROM (SELECT DISTINCT service_name, window_start_ms FROM hot_events WHERE is_anomalous)
JOIN stored_logs USING (service_name)
WHERE epoch_us(event_time) BETWEEN window_start_ms * 1000 AND (window_start_ms + 300000) * 1000
QUALIFY position_no <= 100
