-- uses: log_rows
SELECT event_date, service_name, count(*) AS hit_count,
       count(*) FILTER (body = 'nothing to do, queue is empty') AS exact_count, min(event_time) AS first_hit,
       max(event_time) AS last_hit
FROM log_rows
WHERE body ILIKE '%nothing to do, queue is empty%'
GROUP BY ALL
