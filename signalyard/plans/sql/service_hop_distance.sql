-- uses: service_handoffs
WITH RECURSIVE nodes AS (
    SELECT service_name, count(*) AS events FROM trace_events GROUP BY ALL
), edges AS (
    SELECT from_service, to_service
    FROM service_handoffs
    QUALIFY handoff_count * 10 >= sum(handoff_count) OVER (PARTITION BY to_service)
), walks AS (
    (SELECT service_name, 0 AS hops, NULL::VARCHAR AS via FROM nodes ORDER BY events DESC, service_name LIMIT 1)
    UNION
    SELECT to_service, hops + 1, from_service
    FROM walks JOIN edges ON from_service = service_name
    WHERE hops < (SELECT count(*) FROM nodes)
)
SELECT service_name, min(hops) AS hops, first(via ORDER BY hops, via) AS via_service
FROM nodes LEFT JOIN walks USING (service_name)
GROUP BY ALL
