-- uses: context_validation, anomaly_flags
SELECT *, is_anomalous OR is_metric OR is_security_flag AS is_hot, NOT (is_hot OR is_invalid) AS is_cold,
       is_anomalous AND anomaly_reason IS DISTINCT FROM 'sampled_metric' AS is_genuine
FROM (SELECT source, request_id, record_no, received_at, trace_id, span_id FROM intake_documents)
JOIN context_validation USING (source, request_id, record_no)
JOIN event_feature_record USING (source, request_id, record_no)
JOIN anomaly_flags USING (source, request_id, record_no)
