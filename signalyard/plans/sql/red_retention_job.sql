-- uses: red_metrics_per_minute
SELECT make_timestamp(epoch_us(window_start))::DATE AS metric_date, count(*) AS rows_before,
       count(*) FILTER (kept) AS rows_kept, coalesce(sum(total_requests) FILTER (kept), 0)::BIGINT AS requests_kept
FROM (
    SELECT *, window_start + INTERVAL 720 HOURS > (SELECT max(inserted_at) FROM stored_logs) AS kept
    FROM red_metrics_per_minute
)
GROUP BY ALL
