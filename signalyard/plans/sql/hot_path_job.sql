-- uses: window_volume_rates, anomaly_context, threshold_alerts
SELECT service_name, window_start_ms, event_count, anomaly_count, coalesce(entries, 0)::INT AS context_rows,
       coalesce(alerts, 0) AS alert_count, coalesce(critical, 0) AS critical_alerts
FROM window_volume_rates
LEFT JOIN (SELECT service_name, window_start_ms, count(*) AS entries FROM anomaly_context GROUP BY ALL)
    USING (service_name, window_start_ms)
LEFT JOIN (
    SELECT service_name, window_start // 300000 * 300000 AS window_start_ms, count(*) AS alerts,
           count(*) FILTER (severity = 'CRITICAL') AS critical
    FROM threshold_alerts
    GROUP BY ALL
) USING (service_name, window_start_ms)
