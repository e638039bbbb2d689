-- uses: topic_messages
SELECT partition_no, record_offset // 100000 AS block_no, count(*) AS record_count,
       count(*) - count(doc) AS not_json, count(doc) - count(sent_us) AS bad_timestamp,
       min(record_offset) FILTER (sent_us IS NULL) AS first_broken_offset, not_json + bad_timestamp > 10 AS over_limit
FROM topic_messages
WHERE topic = 'cold'
GROUP BY 1, 2
