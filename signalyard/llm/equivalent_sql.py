"""DuckDB reference queries for validating the corpus queries that can be fully expressed in SQL."""

BENCHMARK_CONTAMINATION = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, doc_id, text FROM documents
),
worded AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS width, array_to_string(words[i:i + 12], ' ') AS passage
    FROM worded, unnest(generate_series(1, greatest(len(words) - 12, 1))) AS starts(i)
    WHERE is_item AND len(words) > 0
),
passages AS (
    SELECT id AS doc_id, width, unnest(generate_series(1, len(words) - width + 1)) AS i, unnest(
        [array_to_string(words[j:j + width - 1], ' ') FOR j IN generate_series(1, len(words) - width + 1)]) AS passage
    FROM worded, (SELECT DISTINCT width FROM windows)
    WHERE NOT is_item
),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(i, i + width)) AS word
    FROM passages JOIN windows USING (passage, width)
),
totals AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits
    GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN totals ON id = doc_id
WHERE NOT is_item
"""
