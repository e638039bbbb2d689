-- uses: usable_tickets
SELECT ticket_id, tickets.service_name, kind, count(alert_id) AS alert_count,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alerts,
       first(alert_type ORDER BY triggered_at, alert_id) AS first_alert_type,
       min(triggered_at * 1000 - started_us) / 1e6 AS detection_s
FROM usable_tickets AS tickets
LEFT JOIN (SELECT DISTINCT * FROM alert_feed) AS alerts ON alerts.service_name = tickets.service_name
    AND window_start * 1000 < ended_us AND window_end * 1000 > started_us
GROUP BY ALL
