-- uses: alert_window_counts, usable_tickets
SELECT threshold_pct, count(DISTINCT minute_no) AS alert_count,
       count(DISTINCT minute_no) FILTER (ticket_id IS NOT NULL) AS true_alerts,
       count(DISTINCT ticket_id) AS tickets_caught, true_alerts / nullif(alert_count, 0) AS alert_precision,
       tickets_caught / (SELECT nullif(count(*), 0) FROM usable_tickets) AS ticket_recall
FROM (SELECT unnest([5, 10, 20, 30, 50, 75]) AS threshold_pct)
LEFT JOIN (SELECT *, row_number() OVER () AS minute_no FROM alert_window_counts) AS minutes
    ON 100 * error_count > threshold_pct * event_count
LEFT JOIN usable_tickets AS tickets ON tickets.service_name = minutes.service_name
    AND started_us < (window_start_ms + 60000) * 1000 AND ended_us > window_start_ms * 1000
GROUP BY threshold_pct
