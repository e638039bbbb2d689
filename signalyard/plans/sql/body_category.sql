-- uses: event_bodies
SELECT source, request_id, record_no, CASE
    WHEN regexp_matches(body, '(?i)out\s*of\s*memory|OOM|heap\s*space') THEN 'oom_error'
    WHEN regexp_matches(body, '(?i)gc\s*pause|full\s*gc|stop.the.world|concurrent\s*mark') THEN 'gc_event'
    WHEN regexp_matches(body, '(?i)connection\s*timed?\s*out') THEN 'connection_timeout'
    WHEN regexp_matches(body, '(?i)connection\s*refused') THEN 'connection_refused'
    WHEN regexp_matches(body, '(?i)pool\s*(wait|exhaust)|waited\s*\d+.*for\s*connection') THEN 'connection_pool_wait'
    WHEN regexp_matches(body, '(?i)sql\s*exception|deadlock|query\s*timeout') THEN 'db_query_error'
    WHEN regexp_matches(body, '(?i)unauthorized|authentication\s*fail|invalid\s*token') THEN 'auth_failure'
    WHEN regexp_matches(body, '(?i)forbidden|access\s*denied|permission') THEN 'permission_denied'
    WHEN regexp_matches(body, '(?i)thread\s*pool\s*(exhaust|reject)|RejectedExecution') THEN 'thread_pool_exhaustion'
    WHEN regexp_matches(body, '(?i)circuit\s*breaker\s*(open|trip)') THEN 'circuit_breaker_open'
    WHEN regexp_matches(body, '(?i)retr(y|ies)\s*(exhaust|exceed|fail)') THEN 'retry_exhausted'
    WHEN regexp_matches(body, '(?i)5\d{2}\s*(internal server|bad gateway|service unavailable|gateway timeout)')
        THEN 'http_server_error'
    WHEN regexp_matches(body, '(?i)4\d{2}\s*(bad request|not found|method not allowed)') THEN 'http_client_error'
    WHEN regexp_matches(body, 'at\s+[\w.$]+\(\w+\.java:\d+\)|Traceback \(most recent call|goroutine \d+')
        THEN 'stack_trace'
    WHEN regexp_matches(body, '(?i)start(ed|ing)|stop(ped|ping)|shutdown|initializ') THEN 'startup_shutdown'
    WHEN regexp_matches(body, '(?i)health|readiness|liveness|ping') THEN 'health_check'
    ELSE 'normal_operation'
END AS log_body_category
FROM event_bodies
