-- uses: event_feature_record
SELECT source, request_id, record_no, reason IS NOT NULL OR preflagged AS is_anomalous, is_security_flag,
       reason AS anomaly_reason
FROM (
    SELECT *,
           regexp_matches(coalesce(body, ''),
               '(?i)unauthorized|forbidden|authentication\s*fail|invalid\s*token|sql\s*injection|xss')
               AS is_security_flag,
           CASE WHEN is_security_flag THEN 'security_event'
                WHEN has_exception THEN 'exception_detected'
                WHEN latency_ms > 5000 THEN 'high_latency'
                WHEN is_server_error THEN 'server_error'
                WHEN connection_failure THEN 'connection_failure'
                WHEN gc_pause_ms > 200 THEN 'high_gc_pause'
                WHEN severity_num = 5 THEN 'critical_severity'
                WHEN is_metric AND NOT preflagged AND epoch_us(received_at) % 1000000 < 100000 THEN 'sampled_metric'
           END AS reason
    FROM event_feature_record JOIN intake_documents USING (source, request_id, record_no)
)
