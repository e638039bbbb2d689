SELECT trace_id, span_id, event_time, service_name, severity, body
FROM stored_logs
WHERE span_id IN (
    SELECT first(span_id ORDER BY event_time DESC, span_id) FROM stored_logs WHERE span_id != '' GROUP BY service_name
)
