SELECT metric, instance_name, component, date_trunc('minute', sampled_at) AS window_start, count(*) AS sample_count,
       count(*) FILTER (step < 0) AS reset_count,
       sum(CASE WHEN step < 0 THEN reading ELSE coalesce(step, 0) END) AS increase, increase / 60 AS rate_per_sec
FROM (
    SELECT *, reading - lag(reading) OVER (PARTITION BY metric, instance_name, component ORDER BY sampled_at) AS step
    FROM (SELECT DISTINCT * FROM metric_samples WHERE ends_with(metric, '_total') AND isfinite(reading))
)
GROUP BY 1, 2, 3, 4
