-- uses: topic_messages
SELECT partition_no, record_offset, make_timestamptz(sent_us) AS event_time,
       make_timestamp(sent_us)::DATE AS event_date, coalesce(trace_id, '') AS trace_id,
       coalesce(span_id, '') AS span_id,
       coalesce(CASE WHEN json_type(wrapper, '$.name') = 'VARCHAR' THEN nullif(wrapper ->> '$.name', '') END,
                service_name, '') AS service_name,
       coalesce(severity, '') AS severity, coalesce(body, '') AS body,
       CASE WHEN json_type(doc, '/ml_features') IN ('OBJECT', 'VARCHAR') THEN doc ->> '/ml_features' ELSE '' END
           AS ml_features,
       coalesce(json_extract(doc, '/is_anomalous')::VARCHAR IN ('true', '1', '1.0'), false) AS is_anomalous,
       coalesce(anomaly_reason, '') AS anomaly_reason, make_timestamptz(received_us) AS aggregator_received_at
FROM (SELECT *, TRY_CAST(doc ->> '/service_name' AS JSON) AS wrapper FROM topic_messages)
WHERE topic = 'cold' AND sent_us IS NOT NULL
