-- uses: hot_events
SELECT service_name, window_start_ms, count(*) FILTER (has_gc_event) AS gc_event_count,
       coalesce(max(gc_pause_ms) FILTER (has_gc_event AND gc_pause_ms > 0), 0) AS gc_pause_max_ms,
       coalesce(avg(gc_pause_ms) FILTER (has_gc_event AND gc_pause_ms > 0), 0) AS gc_pause_avg_ms,
       count(*) FILTER (connection_failure) AS connection_failure_count,
       coalesce(avg(connection_wait_ms) FILTER (connection_wait_ms > 0), 0) AS connection_wait_avg_ms,
       sum(retry_attempt)::BIGINT AS retry_total
FROM hot_events
GROUP BY ALL
