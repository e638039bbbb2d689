SELECT alert_id, service_name, count(*) FILTER (during) AS logs_during, count(*) FILTER (just_before) AS logs_before,
       count(DISTINCT trace_id) FILTER (during AND trace_id != '') AS traces_during,
       first(body ORDER BY time_us DESC, body) FILTER (during) AS last_body
FROM (
    SELECT alert_id, alerts.service_name, trace_id, body, time_us, time_us < window_start * 1000 AS just_before,
           time_us >= window_start * 1000 AND time_us < window_end * 1000 AS during
    FROM (SELECT DISTINCT * FROM alert_feed) AS alerts
    LEFT JOIN (SELECT service_name, trace_id, body, epoch_us(event_time) AS time_us FROM stored_logs) AS logs
        ON logs.service_name = alerts.service_name
        AND time_us >= (window_start - 300000) * 1000 AND time_us < greatest(window_start, window_end) * 1000
)
GROUP BY ALL
