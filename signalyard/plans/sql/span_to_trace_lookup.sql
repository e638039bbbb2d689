WITH wanted AS (
    SELECT span_id FROM stored_logs
    WHERE is_anomalous AND span_id != '' AND inserted_at > (SELECT max(inserted_at) FROM stored_logs) - INTERVAL 1 HOUR
)
SELECT trace_id,
       row_number() OVER (PARTITION BY trace_id ORDER BY event_time, span_id, service_name, severity, body)
           AS position_no,
       span_id, event_time, service_name, severity, body, span_id IN (FROM wanted) AS is_wanted
FROM stored_logs
WHERE trim(trace_id, '0') != '' AND trace_id IN (SELECT trace_id FROM stored_logs WHERE span_id IN (FROM wanted))
