SELECT regexp_replace(body, '[A-Za-z0-9]*[0-9][A-Za-z0-9]*', '#', 'g') AS shape, count(*) AS row_count
FROM stored_logs
GROUP BY ALL
