-- uses: loose_fields
SELECT source, request_id, record_no,
       coalesce(span_attribute.number, duration_field.number, elapsed, 0) AS span_duration_ms,
       CASE WHEN span_attribute IS NOT NULL THEN 'attribute' WHEN duration_field IS NOT NULL THEN 'field'
            WHEN elapsed IS NOT NULL THEN 'timestamps' ELSE 'none' END AS duration_source
FROM (
    SELECT *, coalesce(started.digits, started.whole, 0)::HUGEINT AS start_ns,
           coalesce(ended.digits, ended.whole, 0)::HUGEINT AS end_ns,
           CASE WHEN end_ns > start_ns AND end_ns > 1000000000000000 THEN (end_ns - start_ns) / 1e6 END AS elapsed
    FROM loose_fields
)
