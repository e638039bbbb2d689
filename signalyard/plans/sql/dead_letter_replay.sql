-- uses: processed_events
SELECT source, request_id, record_no, invalid_reason AS old_reason,
       CASE WHEN invalid_reason = 'missing_service_name' THEN invalid_reason
            WHEN NOT regexp_full_match(span, '[0-9a-fA-F]{16}') THEN 'malformed_span_id'
            WHEN trace IS NULL THEN 'missing_trace_id'
            WHEN NOT regexp_full_match(trace, '[0-9a-fA-F]{32}') THEN 'malformed_trace_id' END AS new_reason,
       trace AS trace_id, span AS span_id,
       CASE WHEN new_reason IS NOT NULL THEN 'still_invalid' WHEN is_hot THEN 'already_hot' ELSE 'replayed' END
           AS outcome
FROM (
    SELECT *, nullif(regexp_replace(trace_id, '[-\s\v]', '', 'g'), '') AS trace,
           nullif(regexp_replace(span_id, '[-\s\v]', '', 'g'), '') AS span
    FROM processed_events
    WHERE is_invalid
)
