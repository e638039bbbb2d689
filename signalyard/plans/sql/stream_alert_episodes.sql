WITH gaps AS (
    SELECT *, triggered_at - lag(triggered_at) OVER (PARTITION BY service_name, alert_type ORDER BY triggered_at) AS gap
    FROM (SELECT DISTINCT * FROM alert_feed)
)
SELECT service_name, alert_type, min(triggered_at) AS first_triggered, max(triggered_at) AS last_triggered,
       last_triggered + 300000 AS resolved_at, count(*) AS alert_count,
       count(*) FILTER (severity = 'CRITICAL') AS critical_alerts, max(error_rate) AS peak_error_rate
FROM (
    SELECT *, count(*) FILTER (gap > 300000) OVER (PARTITION BY service_name, alert_type ORDER BY triggered_at)
        AS episode
    FROM gaps
)
GROUP BY service_name, alert_type, episode
