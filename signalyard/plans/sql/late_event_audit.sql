-- uses: event_delays
SELECT service_name, date_trunc('hour', record_time) AS record_hour, count(*) AS event_count,
       count(*) FILTER (delay_ms > 0) AS out_of_order, count(*) FILTER (delay_ms > 60000) AS beyond_grace,
       count(*) FILTER (misses_minute) AS missed_1m, count(*) FILTER (misses_window) AS missed_5m,
       max(delay_ms) AS max_delay_ms
FROM event_delays
GROUP BY ALL
