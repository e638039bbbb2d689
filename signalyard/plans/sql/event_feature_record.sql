-- uses: body_features, retry_http_features, span_duration
SELECT * EXCLUDE (has_pool_wait, duration_source),
       high_severity OR has_gc_event OR has_exception OR connection_failure OR has_pool_wait OR retry_attempt > 0
           OR is_server_error AS is_metric
FROM body_features
JOIN retry_http_features USING (source, request_id, record_no)
JOIN span_duration USING (source, request_id, record_no)
