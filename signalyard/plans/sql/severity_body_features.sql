-- uses: event_bodies
SELECT source, request_id, record_no,
       CASE WHEN level = 'TRACE' THEN 0 WHEN level = 'DEBUG' THEN 1 WHEN level IN ('WARN', 'WARNING') THEN 3
            WHEN level = 'ERROR' THEN 4 WHEN level IN ('CRITICAL', 'FATAL') THEN 5 ELSE 2 END AS severity_num,
       severity_num >= 4 AS high_severity, strlen(body)::INT AS log_body_length_bytes,
       regexp_matches(body, 'at\s+[\w.$]+\(\w+\.java:\d+\)|Traceback \(most recent call|goroutine \d+')
           AS has_stack_trace
FROM event_bodies
