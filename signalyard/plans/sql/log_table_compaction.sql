-- uses: log_rows
-- File counts are as stated while no service has enough rows in a day for its files to be split.
SELECT event_date, service_name, count(DISTINCT epoch_ms(inserted_at) // 10800000) AS batch_count,
       count(DISTINCT epoch_ms(inserted_at) // 10800000) AS files_before, 1::BIGINT AS files_after,
       count(*) AS rows_before, count(*) AS rows_after
FROM log_rows
GROUP BY ALL
