-- uses: processed_events
SELECT date_trunc('minute', received_at) AS window_start, count(*) AS event_count,
       count(*) FILTER (is_hot) AS hot_events, count(*) FILTER (is_cold) AS cold_events,
       count(*) FILTER (is_invalid) AS dead_letters, hot_events / 60 AS hot_per_sec, cold_events / 60 AS cold_per_sec,
       count(*) FILTER (is_anomalous) AS sampled_hot_events,
       (hot_events - sampled_hot_events) / nullif(hot_events, 0) AS hot_saving
FROM processed_events
GROUP BY 1
