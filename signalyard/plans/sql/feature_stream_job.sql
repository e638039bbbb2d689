-- uses: feature_matrix_export, window_trace_examples, anomaly_context
SELECT service_name, window_start_ms, window_start_ms + 300000 AS window_end_ms, 'ml-features-v2' AS schema_version,
       md5(concat_ws('|', window_start_ms, service_name)) AS payload_id, features, anomaly_count,
       representative_trace_ids, coalesce(context, []) AS context_trace_ids
FROM feature_matrix_export
JOIN window_trace_examples USING (service_name, window_start_ms)
LEFT JOIN (
    SELECT service_name, window_start_ms, list(trace_id ORDER BY position_no) AS context
    FROM anomaly_context
    GROUP BY ALL
) USING (service_name, window_start_ms)
