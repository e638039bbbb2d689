-- uses: http_documents
SELECT request_id, doc IS NULL AS is_broken,
       texts[1] AS timestamp_text, texts[2] AS trace_id, texts[3] AS span_id, texts[4] AS severity,
       texts[5] AS flat_service_name, texts[6] AS nested_service_name,
       CASE WHEN json_type(doc, '$.body') = 'VARCHAR' THEN doc ->> '$.body' END AS body,
       CASE WHEN doc IS NOT NULL THEN coalesce(json_extract(doc, '$.is_anomalous')::VARCHAR = 'true', false) END
           AS preflagged
FROM (
    SELECT *, [
        CASE WHEN json_type(field) NOT IN ('OBJECT', 'ARRAY') THEN field ->> '$' END
        FOR field IN json_extract(
            doc, ['$.timestamp', '$.trace_id', '$.span_id', '$.severity', '$.service_name', '$.service.name'])
    ] AS texts
    FROM http_documents
)
