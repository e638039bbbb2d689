-- uses: event_bodies
SELECT source, request_id, record_no,
       coalesce(CASE WHEN failed OR regexp_matches(body, '(?i)latency|response\s*time|duration')
           THEN TRY_CAST(regexp_extract(body, '(?i)(?:latency|duration|time)[=:\s]*(\d+\.?\d*)', 1) AS DOUBLE) END, 0)
           AS latency_ms,
       failed AS connection_failure, wait != '' AS has_pool_wait,
       coalesce(TRY_CAST(wait AS DOUBLE), 0) AS connection_wait_ms
FROM (
    SELECT *, regexp_matches(body, '(?i)connection\s*(?:timeout|refused|reset)') AS failed,
           regexp_extract(
               body, '(?i)waited?\s*(\d+\.?\d*)\s*(?:ms|milliseconds)?\s*(?:for\s*connection|from\s*pool)', 1) AS wait
    FROM event_bodies
)
