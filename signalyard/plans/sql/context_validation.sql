-- uses: intake_documents
SELECT source, request_id, record_no, reason IS NOT NULL AS is_invalid, reason AS invalid_reason,
       CASE WHEN timestamp_text IS NULL THEN 'timestamp_injected' END AS validation_warning,
       coalesce(timestamp_text, strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%dT%H:%M:%S.%fZ'))
           AS timestamp_text,
       coalesce(service_name, 'unknown') AS service_name, coalesce(severity, 'INFO') AS severity,
       received_at AS aggregator_received_at, router_node AS aggregator_node
FROM (
    SELECT *, CASE
        WHEN service_name IS NULL THEN 'missing_service_name'
        WHEN NOT regexp_full_match(span_id, '[0-9a-fA-F]{16}') THEN 'malformed_span_id'
        WHEN trace_id IS NULL THEN 'missing_trace_id'
        WHEN NOT regexp_full_match(trace_id, '[0-9a-fA-F]{32}') THEN 'malformed_trace_id'
    END AS reason
    FROM intake_documents
)
