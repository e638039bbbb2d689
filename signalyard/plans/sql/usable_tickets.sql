SELECT ticket_id, service_name, kind, epoch_us(started_at) AS started_us, epoch_us(ended_at) AS ended_us
FROM incident_tickets
WHERE service_name IS NOT NULL AND ended_at > started_at
