-- uses: topic_messages
WITH fields AS (
    SELECT *,
           [coalesce(field::VARCHAR = 'true', false) FOR field IN json_extract(doc, [
               '/is_anomalous', '/is_security_flag', '/ml_features/has_gc_event', '/ml_features/has_stack_trace',
               '/ml_features/connection_failure'])] AS flags,
           [coalesce(TRY_CAST(field::VARCHAR AS DOUBLE), 0) FOR field IN json_extract(doc, [
               '/ml_features/latency_ms', '/ml_features/span_duration_ms', '/ml_features/gc_pause_ms',
               '/ml_features/connection_wait_ms', '/resource_flat/cpu_utilization', '/ml_features/retry_attempt',
               '/ml_features/severity_num', '/ml_features/log_body_length_bytes',
               '/resource_flat/memory_heap_used_bytes', '/resource_flat/memory_heap_max_bytes'])] AS numbers,
           [CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' ELSE '' END FOR field IN json_extract(doc, [
               '/ml_features/exception_type', '/ml_features/http_status_class', '/ml_features/log_body_category',
               '/resource_flat/host_name'])] AS texts
    FROM topic_messages
    WHERE topic = 'hot' AND doc IS NOT NULL
)
SELECT partition_no, record_offset, record_time, record_value,
       coalesce(sent_us, epoch_us(record_time)) // 1000 AS event_time_ms,
       event_time_ms // 60000 * 60000 AS minute_ms, event_time_ms // 300000 * 300000 AS window_start_ms,
       CASE WHEN sent_us IS NULL THEN 'record' WHEN contains(doc ->> '/timestamp', 'T') THEN 'iso'
            WHEN (doc ->> '/timestamp')::BIGINT > 1000000000000000 THEN 'nanos' ELSE 'millis' END AS time_source,
       coalesce(service_name, 'unknown') AS service_name, upper(coalesce(severity, 'INFO')) AS severity,
       upper(coalesce(severity, '')) IN ('ERROR', 'CRITICAL', 'FATAL') AS is_error, trace_id, span_id, anomaly_reason,
       flags[1] AS is_anomalous, flags[2] AS is_security_flag, flags[3] AS has_gc_event, flags[4] AS has_stack_trace,
       flags[5] AS connection_failure, coalesce(json_type(doc, '/ml_features') = 'OBJECT', false) AS has_features,
       numbers[1] AS latency_ms, numbers[2] AS span_duration_ms, numbers[3] AS gc_pause_ms,
       numbers[4] AS connection_wait_ms, numbers[5] AS cpu_utilization, trunc(numbers[6])::BIGINT AS retry_attempt,
       trunc(numbers[7]) AS severity_num, trunc(numbers[8]) AS body_size, trunc(numbers[9]) AS heap_used,
       trunc(numbers[10]) AS heap_max, texts[1] AS exception_type, texts[2] AS http_status_class,
       texts[3] AS log_body_category, texts[4] AS host_name
FROM fields
