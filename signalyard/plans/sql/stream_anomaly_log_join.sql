-- uses: hot_events, cold_log_rows
SELECT hot.partition_no AS hot_partition, hot.record_offset AS hot_offset, cold.partition_no AS cold_partition,
       cold.record_offset AS cold_offset, lower(hot.trace_id) AS trace_id, hot.service_name AS hot_service,
       cold.service_name AS cold_service, cold.body, epoch_us(cold.event_time) // 1000 - hot.event_time_ms AS gap_ms
FROM hot_events AS hot JOIN cold_log_rows AS cold ON lower(hot.trace_id) = lower(cold.trace_id)
WHERE hot.is_anomalous AND regexp_full_match(hot.trace_id, '[0-9a-fA-F]{32}') AND hot.trace_id != repeat('0', 32)
  AND abs(gap_ms) <= 60000
