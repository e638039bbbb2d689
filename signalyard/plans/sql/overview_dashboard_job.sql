-- uses: trailing_dead_letters, consumer_lag
SELECT 'throughput' AS panel, component AS series, window_start, sum(increase) / 60 AS panel_value
FROM counter_rates WHERE metric = 'events_processed_total' GROUP BY ALL
UNION ALL
SELECT 'route_rate', component, window_start, sum(increase) / 60
FROM counter_rates WHERE metric = 'events_out_total' AND component IN ('hot', 'cold') GROUP BY ALL
UNION ALL
SELECT 'insert_rate', instance_name, window_start, sum(increase) / 60
FROM counter_rates WHERE metric = 'inserted_rows_total' GROUP BY ALL
UNION ALL
SELECT 'dlq_events', 'all', window_start, sum(increase_1h) FROM trailing_dead_letters GROUP BY ALL
UNION ALL
SELECT CASE metric WHEN 'registered_workers' THEN 'workers' ELSE 'connections' END, instance_name,
       date_trunc('minute', sampled_at), last(reading ORDER BY sampled_at, reading)
FROM metric_samples WHERE metric IN ('registered_workers', 'active_connections') AND isfinite(reading) GROUP BY ALL
UNION ALL
SELECT 'topic_lag', consumer_group || ' - ' || topic, window_start, total_lag
FROM consumer_lag WHERE total_lag IS NOT NULL
