-- uses: alerts_in_order
WITH RECURSIVE walk AS (
    SELECT group_no, place, triggered_at AS opened_at, triggered_at AS newest FROM alerts_in_order WHERE place = 1
    UNION ALL
    -- An alert opens the group anew if the last examination before it found the newest alert five minutes old.
    SELECT later.group_no, later.place,
           CASE WHEN triggered_at - 1 - (triggered_at - 1 - opened_at - group_wait_s * 1000) % 300000 - newest >= 300000
                THEN triggered_at ELSE opened_at END,
           triggered_at
    FROM walk JOIN alerts_in_order AS later ON later.group_no = walk.group_no AND later.place = walk.place + 1
), openings AS (
    SELECT service_name, alert_type, receiver, repeat_interval_s, opened_at,
           opened_at + group_wait_s * 1000 AS first_look, list(triggered_at) AS times, max(triggered_at) AS newest
    FROM walk JOIN alerts_in_order USING (group_no, place)
    GROUP BY ALL
)
SELECT service_name, alert_type, receiver, look AS notified_at,
       CASE WHEN look - newest >= 300000 THEN 'resolved' ELSE 'firing' END AS status, opened_at,
       len([seen FOR seen IN times IF seen <= look]) AS alert_count
FROM (SELECT *, unnest(range(first_look, newest + 600000, 300000)) AS look FROM openings)
WHERE status = 'resolved' OR (look - first_look) % (repeat_interval_s * 1000) = 0
