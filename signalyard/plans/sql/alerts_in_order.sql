-- uses: alert_routing
SELECT *, dense_rank() OVER (ORDER BY service_name, alert_type, receiver) AS group_no,
       row_number() OVER (PARTITION BY service_name, alert_type, receiver ORDER BY triggered_at, alert_id) AS place
FROM alert_routing
