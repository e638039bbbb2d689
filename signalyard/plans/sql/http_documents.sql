-- Each request's event as JSON; null unless the payload is one object.
SELECT request_id, received_at, router_node,
       CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END AS doc
FROM http_events
