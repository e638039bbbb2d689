-- uses: alerts_in_order
WITH RECURSIVE walk AS (
    SELECT group_no, place, alert_id AS sent_id, triggered_at AS sent_at FROM alerts_in_order WHERE place = 1
    UNION ALL
    SELECT later.group_no, later.place,
           CASE WHEN triggered_at - sent_at >= repeat_interval_s * 1000 THEN alert_id ELSE sent_id END,
           CASE WHEN triggered_at - sent_at >= repeat_interval_s * 1000 THEN triggered_at ELSE sent_at END
    FROM walk JOIN alerts_in_order AS later ON later.group_no = walk.group_no AND later.place = walk.place + 1
)
SELECT alert_id, service_name, alert_type, receiver, triggered_at, count(*) - 1 AS held_back
FROM walk JOIN alert_routing ON alert_id = sent_id
GROUP BY ALL
