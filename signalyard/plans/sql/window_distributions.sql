-- uses: hot_events
SELECT service_name, window_start_ms, floor(round(coalesce(bits, 0) * 1000, 8) + 0.5) / 1000 AS severity_entropy,
       types::INT AS exception_type_cardinality, coalesce(list_avg(sizes), 0) AS log_body_size_avg_bytes,
       coalesce(sizes[ceil(0.95 * len(sizes))::BIGINT], 0) AS log_body_size_p95_bytes
FROM (
    SELECT service_name, window_start_ms, entropy(severity_num) FILTER (severity_num BETWEEN 0 AND 5) AS bits,
           count(DISTINCT exception_type) FILTER (exception_type != '') AS types,
           list(body_size ORDER BY body_size) FILTER (body_size > 0) AS sizes
    FROM hot_events
    GROUP BY ALL
)
