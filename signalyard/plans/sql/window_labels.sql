-- uses: window_volume_rates, usable_tickets
SELECT windows.service_name, window_start_ms, window_start_ms > starts[ceil(0.7 * len(starts))::BIGINT] AS is_test,
       is_incident, kind
FROM (
    SELECT rates.service_name, window_start_ms, count(ticket_id) > 0 AS is_incident,
           first(kind ORDER BY ticket_id) FILTER (kind IS NOT NULL) AS kind,
           (SELECT list_sort(list(window_start_ms)) FROM window_volume_rates) AS starts
    FROM window_volume_rates AS rates
    LEFT JOIN usable_tickets AS tickets ON tickets.service_name = rates.service_name
        AND started_us < (window_start_ms + 300000) * 1000 AND ended_us > window_start_ms * 1000
    GROUP BY rates.service_name, window_start_ms
) AS windows
