-- uses: trace_events
SELECT trace_id, count(*) AS event_count, count(*) FILTER (is_hot) AS hot_events,
       count(*) FILTER (is_error) AS error_count, count(DISTINCT service_name) AS service_count,
       min(time_ms) AS start_ms, max(time_ms) - min(time_ms) AS duration_ms,
       first(service_name ORDER BY time_ms, service_name) AS first_service
FROM trace_events
GROUP BY ALL
