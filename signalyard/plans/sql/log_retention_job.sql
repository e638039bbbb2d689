-- uses: log_rows
SELECT event_date, service_name, count(*) AS rows_before, count(*) FILTER (kept) AS rows_kept,
       min(event_time) FILTER (kept) AS oldest_kept,
       CASE WHEN bool_and(kept) THEN 'untouched' WHEN bool_or(kept) THEN 'trimmed' ELSE 'dropped' END AS outcome
FROM (SELECT *, date_trunc('second', event_time) + INTERVAL 168 HOURS > max(inserted_at) OVER () AS kept FROM log_rows)
GROUP BY ALL
