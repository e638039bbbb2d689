-- uses: hot_events
SELECT * REPLACE (lower(trace_id) AS trace_id)
FROM (
    SELECT trace_id, service_name, event_time_ms AS time_ms, is_error, true AS is_hot FROM hot_events
    UNION ALL
    SELECT trace_id, service_name, epoch_us(event_time) // 1000, upper(severity) IN ('ERROR', 'CRITICAL', 'FATAL'),
           false
    FROM stored_logs
)
WHERE regexp_full_match(trace_id, '[0-9a-fA-F]{32}') AND trace_id != repeat('0', 32)
