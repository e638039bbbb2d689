-- uses: hot_events
SELECT service_name, window_start_ms, coalesce(list(latency ORDER BY latency) FILTER (latency > 0), []) AS samples
FROM (SELECT *, CASE WHEN span_duration_ms > 0 THEN span_duration_ms ELSE latency_ms END AS latency FROM hot_events)
GROUP BY ALL
