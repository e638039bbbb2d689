-- uses: hot_events
SELECT partition_no, record_offset, event_time_ms, time_source FROM hot_events
