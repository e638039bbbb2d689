-- uses: hot_events
SELECT service_name, window_start_ms, category, list_position(categories, category) AS category_no,
       len([one FOR one IN seen IF one = category]) / len(seen) AS category_share
FROM (
    SELECT *, unnest(categories) AS category
    FROM (
        SELECT service_name, window_start_ms,
               list(CASE WHEN has_features THEN coalesce(nullif(log_body_category, ''), 'normal_operation') END)
                   AS seen,
               ['gc_event', 'oom_error', 'connection_timeout', 'connection_refused', 'connection_pool_wait',
                'db_query_error', 'auth_failure', 'permission_denied', 'http_client_error', 'http_server_error',
                'thread_pool_exhaustion', 'circuit_breaker_open', 'retry_exhausted', 'stack_trace', 'startup_shutdown',
                'health_check', 'normal_operation'] AS categories
        FROM hot_events
        GROUP BY service_name, window_start_ms
    )
)
