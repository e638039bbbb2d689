"""Convert raw lines of JSON events and OTLP/JSON exports to the router's two intake schemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalyard.functions.columns import with_sql_columns
from signalyard.functions.loose_json import with_json_object
from signalyard.schemas import HTTP_EVENTS, OTLP_EXPORTS, build_struct

# Schema of an OTLP/JSON logs request. 64-bit integers may be quoted or unquoted, so they are read as strings.
_VALUE = "STRUCT<stringValue: STRING, intValue: STRING, doubleValue: STRING, boolValue: BOOLEAN>"
_ATTRIBUTES = f"ARRAY<STRUCT<key: STRING, value: {_VALUE}>>"
_LOG_RECORD = f"""STRUCT<timeUnixNano: STRING, observedTimeUnixNano: STRING, severityText: STRING, body: {_VALUE},
                         traceId: STRING, spanId: STRING, attributes: {_ATTRIBUTES}>"""
_SCOPE_LOGS = f"STRUCT<scope: STRUCT<name: STRING>, logRecords: ARRAY<{_LOG_RECORD}>>"
_REQUEST = f"resourceLogs ARRAY<STRUCT<resource: STRUCT<attributes: {_ATTRIBUTES}>, scopeLogs: ARRAY<{_SCOPE_LOGS}>>>"


def requests_from_lines(lines: DataFrame, node: str) -> DataFrame:
    """Convert each ``value`` to a row of ``schemas.HTTP_EVENTS``."""
    return with_sql_columns(
        _with_request_metadata(lines, node), payload="value"
    ).select(*HTTP_EVENTS.names)


def exports_from_lines(lines: DataFrame, node: str) -> DataFrame:
    """Parse each ``value`` into a row of ``schemas.OTLP_EXPORTS``, keeping malformed lines in ``broken_payload``."""
    parse_expr = f"from_json(value, '{_REQUEST}, fault STRING', map('columnNameOfCorruptRecord', 'fault'))"
    documents = with_json_object(
        _with_request_metadata(lines, node), "value", build_struct(), "document"
    )
    parsed = documents.selectExpr(
        "*", f"explode(array(IF(document IS NULL, NULL, {parse_expr}))) AS request"
    )
    log_record = f"""struct(try_cast(log.timeUnixNano AS BIGINT), try_cast(log.observedTimeUnixNano AS BIGINT),
        log.severityText, {_value("log.body")}, log.traceId, log.spanId, {_convert_attributes("log.attributes")})"""
    scope = f"struct(scoped.scope.name, transform(array_compact(scoped.logRecords), log -> {log_record}))"
    resource = f"struct({_convert_attributes('sent.resource.attributes')}, transform(sent.scopeLogs, scoped -> {scope}))"
    target_type = OTLP_EXPORTS["resource_logs"].dataType.simpleString()
    resources = (
        f"CAST(transform(request.resourceLogs, sent -> {resource}) AS {target_type})"
    )
    is_valid = "request IS NOT NULL AND request.fault IS NULL"
    return with_sql_columns(
        parsed,
        resource_logs=f"IF({is_valid}, {resources}, NULL)",
        broken_payload=f"IF({is_valid}, NULL, value)",
    ).select(*OTLP_EXPORTS.names, "broken_payload")


def _with_request_metadata(lines: DataFrame, node: str) -> DataFrame:
    """Add a random request id, the router node and an ingestion timestamp accurate to within two seconds.

    Metric events are sampled on the timestamp's sub-second part. All rows in a batch share one ``current_timestamp``,
    so that part comes from a hash of the line instead, which also keeps sampling deterministic across reruns.
    """
    base_micros = "(unix_seconds(current_timestamp()) - 1) * 1000000"
    received_at = f"timestamp_micros({base_micros} + pmod(xxhash64(value), 1000000))"
    return with_sql_columns(
        lines, request_id="xxhash64(uuid())", received_at=received_at
    ).withColumn("router_node", F.lit(node))


def _value(value: str) -> str:
    numeric_fields = (
        f"try_cast({value}.intValue AS BIGINT), try_cast({value}.doubleValue AS DOUBLE)"
    )
    return f"struct({value}.stringValue, {numeric_fields}, {value}.boolValue)"


def _convert_attributes(attributes: str) -> str:
    return f"transform({attributes}, pair -> struct(pair.key, {_value('pair.value')}))"
