SELECT window_start, len(delays) AS inserted_rows, inserted_rows / 60 AS rows_per_sec,
       delays[ceil(0.50 * inserted_rows)::BIGINT] AS delay_p50_s,
       delays[ceil(0.99 * inserted_rows)::BIGINT] AS delay_p99_s, delays[-1] AS delay_max_s,
       len([delay FOR delay IN delays IF delay > 60]) AS over_a_minute
FROM (
    SELECT date_trunc('minute', inserted_at) AS window_start,
           list_sort(list((epoch_us(inserted_at) - epoch_us(event_time)) / 1e6)) AS delays
    FROM stored_logs
    GROUP BY ALL
)
