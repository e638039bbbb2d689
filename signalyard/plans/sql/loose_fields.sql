-- uses: intake_documents
-- Each event's loosely typed fields in every reading that they allow; a field that is absent is null as a whole.
SELECT source, request_id, record_no,
       coalesce(fields[1], fields[2]) AS retries, coalesce(fields[3], fields[4]) AS status,
       fields[5] AS span_attribute, fields[6] AS duration_field, fields[7] AS started, fields[8] AS ended,
       coalesce(fields[9], fields[10]) AS host, coalesce(fields[11], fields[12]) AS cpu,
       coalesce(fields[13], fields[14]) AS heap_used, coalesce(fields[15], fields[16]) AS heap_max
FROM (
    SELECT *, [
        CASE json_type(field)
            WHEN 'NULL' THEN NULL
            WHEN 'VARCHAR' THEN {
                'text': field ->> '$',
                'whole': coalesce(TRY_CAST(regexp_extract(field ->> '$', '^[+-]?\d+$') AS BIGINT), 0),
                'digits': coalesce(TRY_CAST(regexp_extract(field ->> '$', '^\d+$') AS BIGINT), 0),
                'number': coalesce(TRY_CAST(regexp_extract(field ->> '$', '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE), 0)}
            ELSE CASE WHEN field IS NOT NULL THEN {
                'text': '',
                'whole': coalesce(TRY_CAST(regexp_extract(field, '^-?\d+$') AS BIGINT),
                                  TRY_CAST(trunc(TRY_CAST(field::VARCHAR AS DOUBLE)) AS BIGINT), 0),
                'digits': NULL,
                'number': coalesce(TRY_CAST(field::VARCHAR AS DOUBLE), 0)} END
        END
        FOR field IN json_extract(doc, [
            '/attributes/retry/count', '/attributes/retry.attempt', '/http_status', '/attributes/http.status_code',
            '/attributes/span.duration_ms', '/duration_ms', '/timestamp', '/end_timestamp',
            '/resources/host.name', '/resource/host.name',
            '/resources/host.cpu.utilization', '/resource/host.cpu.utilization',
            '/resources/process.runtime.jvm.memory.heap.used', '/resource/process.runtime.jvm.memory.heap.used',
            '/resources/process.runtime.jvm.memory.heap.max', '/resource/process.runtime.jvm.memory.heap.max'])
    ] AS fields
    FROM intake_documents
)
