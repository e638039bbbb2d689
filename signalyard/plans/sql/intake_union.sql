-- uses: intake_documents
SELECT * EXCLUDE (preflagged, doc) FROM intake_documents
