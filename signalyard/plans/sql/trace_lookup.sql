-- uses: hot_events
SELECT trace_id, span_id, event_time, service_name, severity, body
FROM stored_logs
WHERE trace_id IN (
    SELECT trace_id
    FROM hot_events
    WHERE is_anomalous AND trim(trace_id, '0') != ''
    ORDER BY record_time DESC, partition_no DESC, record_offset DESC
    LIMIT 20
)
