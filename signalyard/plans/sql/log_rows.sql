-- The stored logs with their day and minute and the contents of their feature text.
SELECT * EXCLUDE (doc, numbers), make_timestamp(epoch_us(event_time))::DATE AS event_date,
       date_trunc('minute', event_time) AS event_minute, severity IN ('ERROR', 'CRITICAL', 'FATAL') AS is_error,
       CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'unreadable'
            WHEN json_type(doc, '$.log_body_category') = 'VARCHAR' AND (doc ->> '$.log_body_category') != ''
                THEN doc ->> '$.log_body_category'
            ELSE 'normal_operation' END AS category,
       coalesce(numbers[1], 0) AS latency_ms, coalesce(numbers[2], 0) AS span_duration_ms,
       coalesce(numbers[3], 0) AS http_status
FROM (
    SELECT *, TRY_CAST(ml_features AS JSON) AS doc,
           [coalesce(TRY_CAST(field::VARCHAR AS DOUBLE),
                     TRY_CAST(regexp_extract(field, '^"([+-]?(\d+\.?\d*|\.\d+))"$', 1) AS DOUBLE))
            FOR field IN json_extract(doc, ['$.latency_ms', '$.span_duration_ms', '$.http_status'])] AS numbers
    FROM stored_logs
)
