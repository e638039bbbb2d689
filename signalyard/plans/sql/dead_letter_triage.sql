-- uses: processed_events
SELECT source, service_name, invalid_reason, count(*) AS dead_letters, count(*) FILTER (is_hot) AS also_hot,
       count(*) / min(sent) AS service_share, min(received_at) AS first_seen, max(received_at) AS last_seen,
       first(request_id ORDER BY received_at, request_id) AS example_request_id
FROM (SELECT *, count(*) OVER (PARTITION BY source, service_name) AS sent FROM processed_events)
WHERE is_invalid
GROUP BY ALL
