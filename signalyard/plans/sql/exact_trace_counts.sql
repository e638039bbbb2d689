-- uses: log_rows
SELECT service_name, event_date, count(*) AS row_count, count(DISTINCT trace_id) AS traces_day, (
    SELECT count(DISTINCT trace_id)
    FROM log_rows AS recent
    WHERE recent.service_name = daily.service_name AND recent.trace_id != ''
      AND recent.event_date BETWEEN daily.event_date - 6 AND daily.event_date
) AS traces_week
FROM log_rows AS daily
WHERE trace_id != ''
GROUP BY service_name, event_date
