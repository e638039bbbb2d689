SELECT service_name, alert_type, alert_id, severity, error_rate, triggered_at,
       CASE WHEN max(triggered_at) OVER () - triggered_at >= 300000 THEN 'resolved' ELSE 'firing' END AS status
FROM alert_feed
QUALIFY row_number() OVER (PARTITION BY service_name, alert_type ORDER BY triggered_at DESC, alert_id DESC) = 1
