"""Normalise JSON events and OTLP log exports to a common event schema. No step requires a shuffle."""

from pyspark.sql import DataFrame

from signalyard import schemas
from signalyard.functions.columns import with_sql_columns, aliased_columns
from signalyard.functions.loose_json import (
    coalesce_json,
    scalar_text,
    string_of,
    with_json_object,
)

EVENT_KEY = ("source", "request_id", "record_no")
_REQUEST = ("request_id", "received_at", "router_node")

# Columns ending in "_value" are variants that preserve the sender's original type, or null if the field is missing.
_RESOURCE_VALUES = {
    "host_value": schemas.HOST_NAME,
    "cpu_value": schemas.CPU_UTILIZATION,
    "heap_used_value": schemas.HEAP_USED,
    "heap_max_value": schemas.HEAP_MAX,
}
_OTLP_MEMBERS = ("string_value", "int_value", "double_value", "bool_value")


def decode_http(requests: DataFrame) -> DataFrame:
    """Parse each request's JSON payload into one row of event fields.

    If the payload is not a single JSON object, ``is_broken`` is true, the event fields are null and the raw text is
    kept in ``broken_payload``.
    """

    def get_raw_text(*path: str) -> str:
        return scalar_text("event", "payload", *path)

    def get_attribute(key: str) -> str:
        return f"event.attributes.`{key}`"

    resource_values = {
        name: coalesce_json(f"event.resources.`{key}`", f"event.resource.`{key}`")
        for name, key in _RESOURCE_VALUES.items()
    }
    return with_json_object(requests, "payload", schemas.RAW_EVENT, "event").select(
        *_REQUEST,
        *aliased_columns(
            is_broken="event IS NULL",
            broken_payload="IF(event IS NULL, payload, NULL)",
            timestamp_text=get_raw_text("timestamp"),
            trace_id=get_raw_text("trace_id"),
            span_id=get_raw_text("span_id"),
            severity=get_raw_text("severity"),
            flat_service_name=get_raw_text("service_name"),
            nested_service_name=get_raw_text("service", "name"),
            body=string_of("event.body"),
            preflagged="IF(event IS NULL, NULL, event.is_anomalous IS TRUE)",
            start_value="event.timestamp",
            end_value="event.end_timestamp",
            retry_value=coalesce_json(
                "event.attributes.retry.count", get_attribute(schemas.RETRY_ATTEMPT)
            ),
            http_status_value=coalesce_json(
                "event.http_status", get_attribute(schemas.HTTP_STATUS_CODE)
            ),
            span_duration_value=coalesce_json(get_attribute(schemas.SPAN_DURATION)),
            duration_value=coalesce_json("event.duration_ms"),
            **resource_values,
        ),
    )


def flatten_otlp(exports: DataFrame) -> DataFrame:
    """Flatten exports to one row per log record, with its index in the request, scope and resource attributes.

    An export with a ``broken_payload`` produces a single row with that payload and no log fields.
    """
    if "broken_payload" not in exports.columns:
        exports = with_sql_columns(exports, broken_payload="CAST(NULL AS STRING)")
    resource_keys = {"service_value": schemas.SERVICE_NAME, **_RESOURCE_VALUES}
    resource_fields = ", ".join(
        f"'{name}', {_attribute('logs.resource_attributes', key)}"
        for name, key in resource_keys.items()
    )
    # Look up attributes once per resource, before copying them to its records.
    resources = f"""transform(
        filter(resource_logs, logs -> logs.scope_logs IS NOT NULL),
        logs -> named_struct('origin', named_struct({resource_fields}), 'scopes', logs.scope_logs))"""
    records = f"""flatten(transform({resources}, resource -> flatten(transform(
        filter(resource.scopes, scope -> scope.log_records IS NOT NULL),
        scope -> transform(
            filter(scope.log_records, log -> log IS NOT NULL),
            log -> named_struct('origin', resource.origin, 'scope_name', scope.scope_name, 'log', log))))))"""
    exploded = exports.selectExpr(
        *_REQUEST,
        "broken_payload",
        f"posexplode_outer({records}) AS (record_no, entry)",
    )
    non_empty = exploded.filter("record_no IS NOT NULL OR broken_payload IS NOT NULL")
    return non_empty.selectExpr(
        *_REQUEST, "broken_payload", "record_no", "entry.*"
    ).select(
        *_REQUEST,
        "broken_payload",
        "record_no",
        "scope_name",
        *aliased_columns(
            service_name=string_of("origin.service_value"),
            host_name=string_of("origin.host_value"),
            time_unix_nano="""CASE WHEN log.time_unix_nano > 0 THEN log.time_unix_nano
                                   WHEN log.observed_time_unix_nano > 0 THEN log.observed_time_unix_nano END""",
            trace_id="nullif(log.trace_id, '')",
            span_id="nullif(log.span_id, '')",
            severity="nullif(log.severity_text, '')",
            body="log.body.string_value",
            attribute_count=_attribute_count("log.attributes"),
            retry_value=_attribute("log.attributes", schemas.RETRY_ATTEMPT),
            http_status_value=_attribute("log.attributes", schemas.HTTP_STATUS_CODE),
            span_duration_value=_attribute("log.attributes", schemas.SPAN_DURATION),
            **{name: f"origin.{name}" for name in _RESOURCE_VALUES},
        ),
    )


def _attribute(attributes: str, key: str) -> str:
    """Build SQL that returns the last value for ``key`` in an OTLP attribute list as a variant."""
    variant_casts = ", ".join(
        f"CAST(pair.value.{field} AS VARIANT)" for field in _OTLP_MEMBERS
    )
    matches = f"filter({attributes}, pair -> pair.key = '{key}')"
    return (
        f"try_element_at(transform({matches}, pair -> coalesce({variant_casts})), -1)"
    )


def _attribute_count(attributes: str) -> str:
    """Build SQL that counts the distinct keys whose last entry has a non-null value."""
    has_value = " OR ".join(
        f"pair.value.{field} IS NOT NULL" for field in _OTLP_MEMBERS
    )
    is_last = (
        f"array_position(reverse({attributes}.key), pair.key) = size({attributes}) - i"
    )
    return f"coalesce(array_size(filter({attributes}, (pair, i) -> ({has_value}) AND {is_last})), 0)"


def union_intakes(requests: DataFrame, exports: DataFrame) -> DataFrame:
    """Union the HTTP and OTLP intakes, keeping malformed payloads so they can be quarantined in the same pass."""
    http = with_sql_columns(
        decode_http(requests),
        source="'http'",
        record_no="0",
        service_name="coalesce(flat_service_name, nested_service_name)",
    ).drop("flat_service_name", "nested_service_name")
    otlp = with_sql_columns(
        flatten_otlp(exports),
        source="'otlp'",
        is_broken="broken_payload IS NOT NULL",
        preflagged="false",
        timestamp_text="CAST(time_unix_nano AS STRING)",
    ).drop("scope_name", "host_name", "time_unix_nano", "attribute_count")
    combined = http.unionByName(otlp, allowMissingColumns=True)
    # The single-row explode is an optimizer barrier: it stops later steps being planned and compiled once per intake.
    return combined.selectExpr("*", "explode(array(0)) AS _fence").drop("_fence")


def intake_events(requests: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the events from both intakes, dropping malformed payloads. Resent events are not deduplicated."""
    return union_intakes(requests, exports).filter("NOT is_broken")
