-- uses: alert_window_counts
SELECT md5(concat_ws('|', alert_type, window_start_ms, service_name)) AS alert_id, service_name, alert_type,
       CASE WHEN error_rate > 0.5 THEN 'CRITICAL' ELSE 'WARNING' END AS severity,
       format('{} for service ''{}'' in window [{}, {}]', headline, service_name, window_start_ms,
              window_start_ms + 60000) AS message,
       window_start_ms AS window_start, window_start_ms + 60000 AS window_end, error_rate, event_count
FROM (
    SELECT *, 'ERROR_RATE_THRESHOLD' AS alert_type,
           'Error rate ' || (error_rate * 100)::VARCHAR::DECIMAL(5, 2) || '% exceeds threshold 10.00%' AS headline
    FROM alert_window_counts WHERE error_count * 10 > event_count
    UNION ALL
    SELECT *, 'SECURITY_EVENT', security_events || ' security events detected'
    FROM alert_window_counts WHERE security_events > 0
    UNION ALL
    SELECT *, 'CONNECTION_FAILURE_STORM', connection_failures || ' connection failures'
    FROM alert_window_counts WHERE connection_failures >= 5
    UNION ALL
    SELECT *, 'GC_PRESSURE', gc_events || ' GC events'
    FROM alert_window_counts WHERE gc_events >= 10
)
