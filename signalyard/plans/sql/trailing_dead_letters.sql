-- uses: counter_rates
SELECT instance_name, latest.window_start, sum(earlier.increase) AS increase_1h, count(*)::INT AS minutes_covered
FROM counter_rates AS latest JOIN counter_rates AS earlier USING (metric, instance_name, component)
WHERE metric = 'events_out_total' AND component = 'dlq'
  AND earlier.window_start BETWEEN latest.window_start - INTERVAL 59 MINUTES AND latest.window_start
GROUP BY ALL
