-- Each log record with its own attributes and those of its resource as JSON objects.
WITH resources AS (
    SELECT request_id, received_at, router_node,
           unnest(resource_logs) AS resource, generate_subscripts(resource_logs, 1) AS resource_no
    FROM otlp_exports
), scopes AS (
    SELECT * EXCLUDE (resource), resource.resource_attributes,
           unnest(resource.scope_logs) AS scope, generate_subscripts(resource.scope_logs, 1) AS scope_no
    FROM resources
), entries AS (
    SELECT * EXCLUDE (scope), scope.scope_name,
           unnest(scope.log_records) AS entry, generate_subscripts(scope.log_records, 1) AS entry_no
    FROM scopes
), numbered AS (
    SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY resource_no, scope_no, entry_no) - 1)::INT
        AS record_no
    FROM entries
    WHERE entry IS NOT NULL
), pairs AS (
    SELECT request_id, record_no, 'record' AS owner,
           unnest(entry.attributes) AS pair, generate_subscripts(entry.attributes, 1) AS pair_no
    FROM numbered
    UNION ALL
    SELECT request_id, record_no, 'resource', unnest(resource_attributes), generate_subscripts(resource_attributes, 1)
    FROM numbered
), last_values AS (
    SELECT request_id, record_no, owner, pair.key AS name,
           coalesce(to_json(pair.value.string_value), to_json(pair.value.int_value),
                    to_json(pair.value.double_value), to_json(pair.value.bool_value)) AS content
    FROM pairs
    WHERE pair.key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, record_no, owner, pair.key ORDER BY pair_no DESC) = 1
), objects AS (
    SELECT request_id, record_no, count(*) FILTER (owner = 'record') AS attribute_count,
           to_json(map_from_entries(list((name, content)) FILTER (owner = 'record'))) AS attributes,
           to_json(map_from_entries(list((name, content)) FILTER (owner = 'resource'))) AS resources
    FROM last_values
    WHERE content IS NOT NULL
    GROUP BY ALL
)
SELECT request_id, record_no, received_at, router_node, scope_name, entry, attribute_count, attributes, resources
FROM numbered LEFT JOIN objects USING (request_id, record_no)
