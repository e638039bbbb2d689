SELECT *, (epoch_us(idle_until) - epoch_us(idle_from)) // 1000 AS idle_ms
FROM (
    SELECT partition_no, record_offset,
           lag(record_time) OVER (PARTITION BY partition_no ORDER BY record_offset) AS idle_from,
           record_time AS idle_until
    FROM hot_topic
)
WHERE idle_until > idle_from + INTERVAL 120 SECONDS
