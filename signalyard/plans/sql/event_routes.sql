-- uses: processed_events
SELECT source, request_id, record_no, route, trace_id, service_name, invalid_reason, anomaly_reason, log_body_category
FROM (
    SELECT *, 'hot' AS route FROM processed_events WHERE is_hot
    UNION ALL SELECT *, 'cold' FROM processed_events WHERE is_cold
    UNION ALL SELECT *, 'dlq' FROM processed_events WHERE is_invalid
)
