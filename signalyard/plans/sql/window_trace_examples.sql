-- uses: hot_events
SELECT service_name, window_start_ms,
       coalesce(list(trace_id ORDER BY record_time, partition_no, record_offset) FILTER (trace_id IS NOT NULL), [])[:50]
           AS representative_trace_ids,
       count(trace_id) AS traced_events
FROM hot_events
GROUP BY ALL
