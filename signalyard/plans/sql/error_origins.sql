-- uses: trace_events
SELECT origin_service, service_name AS affected_service, count(*) AS trace_count,
       avg(failed_ms - began_ms) AS avg_delay_ms
FROM (SELECT trace_id, service_name, min(time_ms) AS failed_ms FROM trace_events WHERE is_error GROUP BY ALL)
JOIN (
    SELECT trace_id, first(service_name ORDER BY time_ms, service_name) AS origin_service, min(time_ms) AS began_ms
    FROM trace_events WHERE is_error GROUP BY ALL
) USING (trace_id)
GROUP BY ALL
