-- uses: processed_events
WITH gaps AS (
    SELECT lower(trace_id) AS trace, received_at, service_name, is_genuine,
           received_at > lag(received_at) OVER (PARTITION BY lower(trace_id) ORDER BY received_at) + INTERVAL 60 SECONDS
               AS starts_burst
    FROM processed_events
    WHERE NOT is_invalid AND trace_id != repeat('0', 32)
)
SELECT trace AS trace_id, min(received_at) AS first_received, max(received_at) AS last_received,
       count(*) AS event_count, count(DISTINCT service_name) AS service_count, bool_or(is_genuine) AS has_anomaly
FROM (SELECT *, count(*) FILTER (starts_burst) OVER (PARTITION BY trace ORDER BY received_at) AS burst FROM gaps)
GROUP BY trace, burst
