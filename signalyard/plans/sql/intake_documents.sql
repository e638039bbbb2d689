-- uses: http_event_decode, otlp_log_flatten
-- The events of both intakes, each with a JSON object that holds its loosely typed fields.
SELECT 'http' AS source, request_id, 0 AS record_no, received_at, router_node, timestamp_text, trace_id, span_id,
       coalesce(flat_service_name, nested_service_name) AS service_name, severity, body, preflagged, doc
FROM http_event_decode JOIN http_documents USING (request_id)
WHERE NOT is_broken
UNION ALL
SELECT 'otlp', request_id, record_no, received_at, router_node, time_unix_nano::VARCHAR, trace_id, span_id,
       service_name, severity, body, false, json_object('attributes', attributes, 'resources', resources)
FROM otlp_log_flatten JOIN otlp_records USING (request_id, record_no)
