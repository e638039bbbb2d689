WITH commits AS (
    SELECT *, date_trunc('minute', sampled_at) AS window_start
    FROM offset_samples
    WHERE consumer_group != '' AND offset_value IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, partition_no, window_start ORDER BY sampled_at DESC) = 1
), lags AS (
    SELECT commits.*, CASE WHEN ends.offset_value IS NOT NULL
                           THEN greatest(ends.offset_value - commits.offset_value, 0) END AS behind
    FROM commits
    ASOF LEFT JOIN (SELECT * FROM offset_samples WHERE consumer_group = '' AND offset_value IS NOT NULL) AS ends
        ON commits.topic = ends.topic AND commits.partition_no = ends.partition_no
        AND commits.sampled_at >= ends.sampled_at
)
SELECT consumer_group, topic, window_start, count(*) AS partition_count, count(*) - count(behind) AS unknown_partitions,
       sum(behind)::BIGINT AS total_lag, max(behind) AS max_lag
FROM lags
GROUP BY ALL
