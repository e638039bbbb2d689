-- uses: event_bodies
SELECT source, request_id, record_no,
       regexp_matches(body, '(?i)gc\s*pause|stop.the.world|full\s*gc|concurrent\s*mark') AS has_gc_event,
       coalesce(CASE WHEN has_gc_event
           THEN TRY_CAST(regexp_extract(body, '(?i)(\d+\.?\d*)\s*(?:ms|milliseconds)', 1) AS DOUBLE) END, 0)
           AS gc_pause_ms,
       regexp_matches(body, '(?i)exception|error|fatal|panic|traceback|stack\s*trace') AS has_exception,
       CASE WHEN has_exception THEN regexp_extract(body, '[A-Z][a-zA-Z]*(?:Exception|Error|Fault)') ELSE '' END
           AS exception_type
FROM event_bodies
