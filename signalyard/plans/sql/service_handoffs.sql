-- uses: trace_events
SELECT from_service, service_name AS to_service, count(*) AS handoff_count, count(DISTINCT trace_id) AS trace_count,
       avg(gap_ms) AS avg_gap_ms
FROM (
    SELECT *, lag(service_name) OVER in_trace AS from_service, time_ms - lag(time_ms) OVER in_trace AS gap_ms
    FROM trace_events
    WINDOW in_trace AS (PARTITION BY trace_id ORDER BY time_ms, service_name)
)
WHERE from_service != service_name
GROUP BY ALL
