-- uses: hot_events
WITH RECURSIVE anomalies AS (
    SELECT * FROM hot_events WHERE is_anomalous AND anomaly_reason IS DISTINCT FROM 'sampled_metric'
), nodes AS (
    SELECT service_name, window_start_ms, count(*) AS anomaly_events,
           row_number() OVER (ORDER BY window_start_ms, service_name) AS node
    FROM anomalies GROUP BY service_name, window_start_ms HAVING count(*) >= 5
), visits AS (
    SELECT DISTINCT node, lower(trace_id) AS trace
    FROM anomalies JOIN nodes USING (service_name, window_start_ms)
    WHERE regexp_full_match(trace_id, '[0-9a-fA-F]{32}') AND trace_id != repeat('0', 32)
), links AS (
    SELECT one.node, other.node AS peer FROM visits AS one JOIN visits AS other USING (trace)
    UNION
    SELECT one.node, other.node FROM nodes AS one JOIN nodes AS other USING (service_name)
    WHERE abs(one.window_start_ms - other.window_start_ms) = 300000
), reach AS (
    SELECT node, node AS member FROM nodes
    UNION
    SELECT reach.node, peer FROM reach JOIN links ON links.node = member
)
SELECT nodes.service_name, nodes.window_start_ms, nodes.anomaly_events, head.window_start_ms AS cluster_start_ms,
       head.service_name AS cluster_service, cluster_size
FROM nodes
JOIN (SELECT node, min(member) AS first_member, count(*) AS cluster_size FROM reach GROUP BY ALL) USING (node)
JOIN nodes AS head ON head.node = first_member
