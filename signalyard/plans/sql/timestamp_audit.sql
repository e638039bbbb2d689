-- uses: hot_events
SELECT service_name, count(*) AS event_count, count(*) FILTER (time_source = 'record') AS unreadable,
       count(*) FILTER (number < 1e11) AS sent_in_seconds,
       count(*) FILTER (number >= 1e14 AND number < 1e17) AS sent_in_microseconds,
       count(*) FILTER (event_time_ms > epoch_us(record_time) // 1000 + 60000) AS ahead_of_broker
FROM (
    SELECT *, TRY_CAST(regexp_extract(record_value ->> '$.timestamp', '^\d+$') AS BIGINT) AS number FROM hot_events
)
GROUP BY ALL
