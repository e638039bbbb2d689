-- The records of both topics with their JSON object, its text fields, and its two times in microseconds.
WITH documents AS (
    SELECT *, CASE WHEN json_type(TRY_CAST(record_value AS JSON)) = 'OBJECT' THEN TRY_CAST(record_value AS JSON) END
        AS doc
    FROM (SELECT 'hot' AS topic, * FROM hot_topic UNION ALL SELECT 'cold', * FROM cold_topic)
), fields AS (
    SELECT *,
           [CASE WHEN json_type(field) = 'VARCHAR' THEN field ->> '$' END FOR field IN json_extract(
               doc, ['/trace_id', '/span_id', '/service_name', '/severity', '/body', '/anomaly_reason'])] AS texts,
           [CASE WHEN NOT regexp_full_match(written, '\d+') THEN epoch_us(TRY_CAST(regexp_extract(written,
                     '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)$') AS TIMESTAMPTZ))
                 WHEN TRY_CAST(written AS BIGINT) > 1000000000000000 THEN TRY_CAST(written AS BIGINT) // 1000
                 ELSE TRY_CAST(written AS BIGINT) * 1000 END
            FOR written IN json_extract_string(doc, ['/timestamp', '/aggregator_received_at'])] AS times
    FROM documents
)
SELECT * EXCLUDE (texts, times), texts[1] AS trace_id, texts[2] AS span_id, texts[3] AS service_name,
       texts[4] AS severity, texts[5] AS body, texts[6] AS anomaly_reason, times[1] AS sent_us, times[2] AS received_us
FROM fields
