-- uses: red_metrics_all_traffic
SELECT service_name, window_start_ms,
       sum(error_count) OVER minutes / sum(total_requests) OVER minutes / 0.01::DOUBLE AS burn_5m,
       sum(error_count) OVER hour / sum(total_requests) OVER hour / 0.01::DOUBLE AS burn_1h,
       sum(error_count) OVER month / sum(total_requests) OVER month / 0.01::DOUBLE AS burn_30d,
       1000 * sum(error_count) OVER minutes > 144 * sum(total_requests) OVER minutes
           AND 1000 * sum(error_count) OVER hour > 144 * sum(total_requests) OVER hour AS is_burning
FROM red_metrics_all_traffic
WINDOW minutes AS (PARTITION BY service_name ORDER BY window_start_ms RANGE 299999 PRECEDING),
       hour AS (PARTITION BY service_name ORDER BY window_start_ms RANGE 3599999 PRECEDING),
       month AS (PARTITION BY service_name ORDER BY window_start_ms RANGE 2591999999 PRECEDING)
