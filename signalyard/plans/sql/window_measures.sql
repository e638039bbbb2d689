-- uses: window_volume_rates, window_latency, window_gc_dependency, window_distributions
SELECT *
FROM window_volume_rates
JOIN window_latency USING (service_name, window_start_ms)
JOIN window_gc_dependency USING (service_name, window_start_ms)
JOIN window_distributions USING (service_name, window_start_ms)
