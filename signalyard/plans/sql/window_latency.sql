-- uses: window_latency_samples
SELECT service_name, window_start_ms, len(samples) AS sample_count, coalesce(list_avg(samples), 0) AS latency_avg_ms,
       coalesce(samples[ceil(0.50 * sample_count)::BIGINT], 0) AS latency_p50_ms,
       coalesce(samples[ceil(0.95 * sample_count)::BIGINT], 0) AS latency_p95_ms,
       coalesce(samples[ceil(0.99 * sample_count)::BIGINT], 0) AS latency_p99_ms,
       coalesce(latency_p99_ms / nullif(latency_p50_ms, 0), 0) AS latency_p99_p50_ratio
FROM window_latency_samples
