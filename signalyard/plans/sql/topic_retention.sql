WITH records AS (
    SELECT 'hot' AS topic, record_time, INTERVAL 24 HOURS AS retention FROM hot_topic
    UNION ALL SELECT 'cold', record_time, INTERVAL 168 HOURS FROM cold_topic
    UNION ALL SELECT 'alerts', make_timestamptz(triggered_at * 1000), INTERVAL 72 HOURS FROM alert_feed
)
SELECT topic, make_timestamp(epoch_us(record_time))::DATE AS record_date, count(*) AS records_before,
       count(*) FILTER (kept) AS records_kept, min(record_time) FILTER (kept) AS oldest_kept
FROM (SELECT *, record_time + retention >= max(record_time) OVER () AS kept FROM records)
GROUP BY ALL
