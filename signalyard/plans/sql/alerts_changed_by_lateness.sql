-- uses: event_delays
WITH raised AS (
    SELECT on_time_only, service_name, minute_ms,
           CASE WHEN count(*) FILTER (is_error) * 2 > count(*) THEN 'CRITICAL' ELSE 'WARNING' END AS grade,
           unnest([CASE WHEN count(*) FILTER (is_error) * 10 > count(*) THEN 'ERROR_RATE_THRESHOLD' END,
                   CASE WHEN bool_or(is_security_flag) THEN 'SECURITY_EVENT' END,
                   CASE WHEN count(*) FILTER (connection_failure) >= 5 THEN 'CONNECTION_FAILURE_STORM' END,
                   CASE WHEN count(*) FILTER (has_gc_event) >= 10 THEN 'GC_PRESSURE' END]) AS alert_type
    FROM (
        SELECT *, false AS on_time_only FROM event_delays
        UNION ALL SELECT *, true FROM event_delays WHERE NOT misses_minute
    )
    GROUP BY on_time_only, service_name, minute_ms
)
SELECT service_name, minute_ms AS window_start_ms, alert_type, everything.grade AS severity_all,
       on_time.grade AS severity_on_time,
       CASE WHEN severity_on_time IS NULL THEN 'missed' WHEN severity_all IS NULL THEN 'spurious' ELSE 'regraded' END
           AS effect,
       late_events
FROM (SELECT * FROM raised WHERE NOT on_time_only) AS everything
FULL JOIN (SELECT * FROM raised WHERE on_time_only) AS on_time USING (service_name, minute_ms, alert_type)
JOIN (SELECT service_name, minute_ms, count(*) FILTER (misses_minute) AS late_events FROM event_delays GROUP BY ALL)
    USING (service_name, minute_ms)
WHERE alert_type IS NOT NULL AND severity_all IS DISTINCT FROM severity_on_time
