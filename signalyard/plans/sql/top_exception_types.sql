-- uses: hot_events
SELECT service_name,
       row_number() OVER (PARTITION BY service_name ORDER BY count(*) DESC, exception_type)::INT AS rank_no,
       exception_type, count(*) AS event_count, count(DISTINCT trace_id) AS trace_count,
       count(*) FILTER (has_stack_trace) AS with_stack_trace, min(event_time_ms) AS first_seen_ms,
       max(event_time_ms) AS last_seen_ms
FROM hot_events
WHERE exception_type != ''
GROUP BY service_name, exception_type
QUALIFY rank_no <= 5
