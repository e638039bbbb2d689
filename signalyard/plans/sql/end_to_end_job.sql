-- uses: processed_events
WITH timed AS (
    SELECT *, TRY_CAST(regexp_extract(timestamp_text, '^\d+$') AS BIGINT) AS digits,
           coalesce(CASE WHEN digits > 1000000000000000 THEN digits // 1000 ELSE digits * 1000 END,
               epoch_us(TRY_CAST(regexp_extract(timestamp_text,
                   '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ)))
               AS sent_us,
           coalesce(sent_us, epoch_us(received_at)) AS time_us
    FROM processed_events
), logs AS (
    SELECT service_name, sent_us FROM timed WHERE is_cold AND sent_us IS NOT NULL
), minutes AS (
    SELECT service_name,
           (count(*) FILTER (high_severity) * 10 > count(*))::INT + bool_or(is_security_flag)::INT
               + (count(*) FILTER (connection_failure) >= 5)::INT + (count(*) FILTER (has_gc_event) >= 10)::INT
               AS alerts
    FROM timed WHERE is_hot GROUP BY service_name, time_us // 60000000
), windows AS (
    SELECT service_name, time_us // 300000000 * 300000000 AS start_us, bool_or(is_anomalous) AS anomalous
    FROM timed WHERE is_hot GROUP BY ALL
), contexts AS (
    SELECT windows.service_name, least(count(sent_us), 100) AS entries
    FROM windows LEFT JOIN logs
        ON anomalous AND logs.service_name = windows.service_name AND sent_us BETWEEN start_us AND start_us + 300000000
    GROUP BY windows.service_name, start_us
)
SELECT service_name, count(*) AS event_count, count(*) FILTER (is_hot) AS hot_events,
       count(*) FILTER (is_cold) AS cold_events, count(*) FILTER (is_invalid) AS dead_letters,
       count(sent_us) FILTER (is_cold) AS stored_rows,
       count(DISTINCT sent_us // 60000000) FILTER (is_cold) AS red_minutes,
       (SELECT coalesce(sum(alerts), 0)::BIGINT FROM minutes WHERE service_name = timed.service_name) AS alert_count,
       (SELECT count(*) FROM contexts WHERE service_name = timed.service_name) AS feature_windows,
       (SELECT coalesce(sum(entries), 0)::BIGINT FROM contexts WHERE service_name = timed.service_name) AS context_rows
FROM timed
GROUP BY service_name
