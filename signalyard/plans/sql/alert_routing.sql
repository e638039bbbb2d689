SELECT DISTINCT alert_id, service_name, alert_type, triggered_at,
       CASE WHEN upper(replace(severity, '_', '')) = 'CRITICAL' THEN 'critical-alerts'
            WHEN upper(replace(alert_type, '_', '')) = 'SECURITYEVENT' THEN 'security-alerts'
            ELSE 'default' END AS receiver,
       CASE receiver WHEN 'critical-alerts' THEN 10 WHEN 'security-alerts' THEN 0 ELSE 30 END AS group_wait_s,
       CASE receiver WHEN 'critical-alerts' THEN 3600 ELSE 14400 END AS repeat_interval_s
FROM alert_feed
