-- uses: otlp_records
SELECT request_id, record_no,
       CASE WHEN json_type(resources, '/service.name') = 'VARCHAR' THEN resources ->> '/service.name' END
           AS service_name,
       CASE WHEN json_type(resources, '/host.name') = 'VARCHAR' THEN resources ->> '/host.name' END AS host_name,
       scope_name,
       CASE WHEN entry.time_unix_nano > 0 THEN entry.time_unix_nano
            WHEN entry.observed_time_unix_nano > 0 THEN entry.observed_time_unix_nano END AS time_unix_nano,
       nullif(entry.trace_id, '') AS trace_id, nullif(entry.span_id, '') AS span_id,
       nullif(entry.severity_text, '') AS severity, entry.body.string_value AS body,
       coalesce(attribute_count, 0)::INT AS attribute_count
FROM otlp_records
