-- uses: hot_events, log_rows
-- Each trace with a security event and the days that hold it; a null day if none does.
SELECT DISTINCT trace_id, event_date
FROM (SELECT DISTINCT trace_id FROM hot_events WHERE is_security_flag AND trace_id != '')
LEFT JOIN log_rows USING (trace_id)
