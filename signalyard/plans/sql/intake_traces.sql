-- uses: processed_events
SELECT lower(trace_id) AS trace_id, count(*) AS event_count, bool_or(is_genuine) AS has_anomaly
FROM processed_events
WHERE NOT is_invalid
GROUP BY 1
