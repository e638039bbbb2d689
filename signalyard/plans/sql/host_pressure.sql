-- uses: hot_events
SELECT service_name, host_name, window_start_ms, count(*) AS event_count, count(*) FILTER (is_error) AS error_count,
       avg(cpu_utilization) FILTER (cpu_utilization > 0) AS cpu_avg,
       max(heap_used / nullif(heap_max, 0)) FILTER (heap_used > 0 AND heap_max > 0) AS heap_ratio_max,
       coalesce(sum(gc_pause_ms) FILTER (has_gc_event AND gc_pause_ms > 0), 0) AS gc_pause_total_ms
FROM hot_events
WHERE host_name != ''
GROUP BY ALL
