-- uses: event_routes
SELECT * FROM event_routes
