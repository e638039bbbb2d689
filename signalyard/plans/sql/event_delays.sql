-- uses: hot_events
SELECT *, greatest(front_ms - event_time_ms, 0) AS delay_ms,
       coalesce(minute_ms + 60000 <= front_ms - 60000, false) AS misses_minute,
       coalesce(window_start_ms + 300000 <= front_ms - 60000, false) AS misses_window
FROM (
    SELECT *, max(event_time_ms) OVER (
        PARTITION BY partition_no ORDER BY record_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS front_ms
    FROM hot_events
)
