-- uses: log_rows, cold_log_rows
SELECT event_date, service_name, count(*) FILTER (was_stored) AS stored_rows,
       count(*) FILTER (NOT was_stored) AS incoming_rows,
       stored_rows - count(DISTINCT line) FILTER (was_stored) AS removed_repeats,
       count(DISTINCT line) - count(DISTINCT line) FILTER (was_stored) AS inserted_rows,
       count(DISTINCT line) AS rows_after
FROM (
    SELECT event_date, service_name, (event_time, trace_id, span_id, severity, body) AS line, true AS was_stored
    FROM log_rows
    UNION ALL
    SELECT event_date, service_name, (event_time, trace_id, span_id, severity, body), false FROM cold_log_rows
)
GROUP BY event_date, service_name
