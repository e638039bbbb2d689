-- uses: severity_body_features, body_category, gc_exception_features, connection_features
SELECT *
FROM severity_body_features
JOIN body_category USING (source, request_id, record_no)
JOIN gc_exception_features USING (source, request_id, record_no)
JOIN connection_features USING (source, request_id, record_no)
