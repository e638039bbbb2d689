-- uses: hot_events
SELECT service_name, minute_ms AS window_start_ms, count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
       error_count / event_count AS error_rate,
       count(*) FILTER (epoch_us(record_time) > (minute_ms + 120000) * 1000) AS late_events,
       max(record_time) AS last_arrival
FROM hot_events
GROUP BY service_name, minute_ms
