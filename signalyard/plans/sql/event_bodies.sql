-- uses: intake_documents
SELECT source, request_id, record_no, upper(severity) AS level, coalesce(body, '') AS body FROM intake_documents
