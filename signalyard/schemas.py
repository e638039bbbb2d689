"""Explicit schemas for the input tables and their JSON payloads. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
VARIANT = VariantType()


def build_struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a struct from the fields of ``bases``, followed by ``fields``."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Attribute names. A dotted name is a single key, not a nested path.
SERVICE_NAME = "service.name"
HOST_NAME = "host.name"
CPU_UTILIZATION = "host.cpu.utilization"
HEAP_USED = "process.runtime.jvm.memory.heap.used"
HEAP_MAX = "process.runtime.jvm.memory.heap.max"
RETRY_ATTEMPT = "retry.attempt"
HTTP_STATUS_CODE = "http.status_code"
SPAN_DURATION = "span.duration_ms"

_REQUEST = build_struct(request_id=LONG, received_at=TIMESTAMP, router_node=STRING)
HTTP_EVENTS = build_struct(_REQUEST, payload=STRING)

_OTLP_VALUE = build_struct(
    string_value=STRING, int_value=LONG, double_value=DOUBLE, bool_value=BOOLEAN
)
_OTLP_ATTRIBUTES = ArrayType(build_struct(key=STRING, value=_OTLP_VALUE))
_OTLP_RECORD = build_struct(
    time_unix_nano=LONG,
    observed_time_unix_nano=LONG,
    severity_text=STRING,
    body=_OTLP_VALUE,
    trace_id=STRING,
    span_id=STRING,
    attributes=_OTLP_ATTRIBUTES,
)
_OTLP_SCOPE = build_struct(scope_name=STRING, log_records=ArrayType(_OTLP_RECORD))
_OTLP_RESOURCE = build_struct(
    resource_attributes=_OTLP_ATTRIBUTES, scope_logs=ArrayType(_OTLP_SCOPE)
)
OTLP_EXPORTS = build_struct(_REQUEST, resource_logs=ArrayType(_OTLP_RESOURCE))

LINES = build_struct(value=STRING)
TOPIC = build_struct(
    record_offset=LONG,
    partition_no=LONG,
    record_time=TIMESTAMP,
    record_key=STRING,
    record_value=STRING,
)
RECORD_KEY = ("partition_no", "record_offset")

STORED_LOGS = build_struct(
    event_time=TIMESTAMP,
    trace_id=STRING,
    span_id=STRING,
    service_name=STRING,
    severity=STRING,
    body=STRING,
    ml_features=STRING,
    is_anomalous=BOOLEAN,
    anomaly_reason=STRING,
    aggregator_received_at=TIMESTAMP,
    inserted_at=TIMESTAMP,
)

ALERTS = build_struct(
    alert_id=STRING,
    service_name=STRING,
    alert_type=STRING,
    severity=STRING,
    message=STRING,
    window_start=LONG,
    window_end=LONG,
    error_rate=DOUBLE,
    event_count=LONG,
    triggered_at=LONG,
)

METRIC_SAMPLES = build_struct(
    sampled_at=TIMESTAMP,
    metric=STRING,
    instance_name=STRING,
    component=STRING,
    reading=DOUBLE,
)
OFFSET_SAMPLES = build_struct(
    sampled_at=TIMESTAMP,
    topic=STRING,
    partition_no=LONG,
    consumer_group=STRING,
    offset_value=LONG,
)
INCIDENT_TICKETS = build_struct(
    ticket_id=LONG,
    service_name=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    kind=STRING,
)

TABLES = {
    "http_events": HTTP_EVENTS,
    "otlp_exports": OTLP_EXPORTS,
    "hot_topic": TOPIC,
    "cold_topic": TOPIC,
    "stored_logs": STORED_LOGS,
    "alert_feed": ALERTS,
    "metric_samples": METRIC_SAMPLES,
    "offset_samples": OFFSET_SAMPLES,
    "incident_tickets": INCIDENT_TICKETS,
}

_RAW_RESOURCE = build_struct(
    **dict.fromkeys((HOST_NAME, CPU_UTILIZATION, HEAP_USED, HEAP_MAX), VARIANT)
)

# Raw event payload as sent by an application.
RAW_EVENT = build_struct(
    timestamp=VARIANT,
    end_timestamp=VARIANT,
    trace_id=VARIANT,
    span_id=VARIANT,
    service=build_struct(name=VARIANT),
    service_name=VARIANT,
    severity=VARIANT,
    body=VARIANT,
    http_status=VARIANT,
    duration_ms=VARIANT,
    is_anomalous=BOOLEAN,
    attributes=build_struct(
        retry=build_struct(count=VARIANT),
        **dict.fromkeys((RETRY_ATTEMPT, HTTP_STATUS_CODE, SPAN_DURATION), VARIANT)
    ),
    resources=_RAW_RESOURCE,
    resource=_RAW_RESOURCE,
)

EVENT_FEATURES = build_struct(
    severity_num=INT,
    high_severity=BOOLEAN,
    log_body_length_bytes=INT,
    has_stack_trace=BOOLEAN,
    log_body_category=STRING,
    has_gc_event=BOOLEAN,
    gc_pause_ms=DOUBLE,
    has_exception=BOOLEAN,
    exception_type=STRING,
    latency_ms=DOUBLE,
    connection_failure=BOOLEAN,
    connection_wait_ms=DOUBLE,
    retry_attempt=LONG,
    http_status=LONG,
    http_status_class=STRING,
    is_server_error=BOOLEAN,
    is_client_error=BOOLEAN,
    span_duration_ms=DOUBLE,
)

RESOURCE_FLAT = build_struct(
    host_name=STRING,
    cpu_utilization=DOUBLE,
    memory_heap_used_bytes=LONG,
    memory_heap_max_bytes=LONG,
)

# Message published by the intake router; the schema is the same for all routes.
ROUTED_MESSAGE = build_struct(
    source=STRING,
    request_id=LONG,
    record_no=INT,
    timestamp=STRING,
    trace_id=STRING,
    span_id=STRING,
    service_name=STRING,
    severity=STRING,
    body=STRING,
    is_invalid=BOOLEAN,
    invalid_reason=STRING,
    validation_warning=STRING,
    is_anomalous=BOOLEAN,
    anomaly_reason=STRING,
    is_metric=BOOLEAN,
    is_security_flag=BOOLEAN,
    is_hot=BOOLEAN,
    aggregator_received_at=TIMESTAMP,
    aggregator_node=STRING,
    ml_features=EVENT_FEATURES,
    resource_flat=RESOURCE_FLAT,
)

# Message fields read by the hot path. The router is not the topic's only producer, so field types are not guaranteed.
HOT_HEADER = build_struct(
    timestamp=VARIANT,
    trace_id=VARIANT,
    span_id=VARIANT,
    service_name=VARIANT,
    severity=VARIANT,
    anomaly_reason=VARIANT,
    is_anomalous=BOOLEAN,
    is_security_flag=BOOLEAN,
)
HOT_MESSAGE = build_struct(
    HOT_HEADER,
    ml_features=build_struct(
        severity_num=DOUBLE,
        log_body_length_bytes=DOUBLE,
        has_stack_trace=BOOLEAN,
        log_body_category=VARIANT,
        has_gc_event=BOOLEAN,
        gc_pause_ms=DOUBLE,
        exception_type=VARIANT,
        latency_ms=DOUBLE,
        connection_failure=BOOLEAN,
        connection_wait_ms=DOUBLE,
        retry_attempt=VARIANT,
        http_status_class=VARIANT,
        span_duration_ms=DOUBLE,
    ),
    resource_flat=build_struct(
        host_name=VARIANT,
        cpu_utilization=DOUBLE,
        memory_heap_used_bytes=DOUBLE,
        memory_heap_max_bytes=DOUBLE,
    ),
)

# Message fields read by the log loader.
COLD_MESSAGE = build_struct(
    timestamp=VARIANT,
    trace_id=VARIANT,
    span_id=VARIANT,
    service_name=VARIANT,
    severity=VARIANT,
    body=VARIANT,
    ml_features=STRING,
    is_anomalous=VARIANT,
    anomaly_reason=VARIANT,
    aggregator_received_at=VARIANT,
)
