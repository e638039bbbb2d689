-- uses: feature_matrix_export
SELECT steps.service_name, steps.window_start_ms,
       flatten(list(coalesce(features, repeat([0::DOUBLE], 41)) ORDER BY step_ms)) AS sequence_values,
       list(features IS NOT NULL ORDER BY step_ms) AS step_present
FROM (
    SELECT service_name, window_start_ms, window_start_ms - unnest(range(12)) * 300000 AS step_ms
    FROM feature_matrix_export
) AS steps
LEFT JOIN feature_matrix_export AS earlier
    ON earlier.service_name = steps.service_name AND earlier.window_start_ms = step_ms
GROUP BY ALL
